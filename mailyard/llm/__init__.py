"""Preparation of training text for language models."""
