"""Deeply nested pages with stray end tags. The pages are made up for the tests."""

import time

from mailyard.llm import pages


def test_stray_end_tags_take_linear_time():
    start = time.perf_counter()
    nodes, blocks = pages.parse("<div>" * 30_000 + "text</section>" * 30_000 + "</div>" * 30_000 + "end")
    assert time.perf_counter() - start < 5
    assert len(nodes) == 30_001 and len(blocks) == 30_001 and blocks[-1] == (0, "end")
