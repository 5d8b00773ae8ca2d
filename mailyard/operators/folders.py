"""Which folder a message belongs in, learned from mail that people have filed."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.operators.terms import body_terms
from mailyard.operators.threads import ascii_lower

FEATURES = 1 << 14


def folder(path: Column) -> Column:
    """``inbox/projects`` for ``lee-a/inbox/projects/12.``: the path without mailbox and file name."""
    parts = F.split(path, "/")
    return F.array_join(F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0))), "/")


def _clues() -> Column:
    """What a message shows before it is filed: people, their part in it, subject and body words.

    A mailbox is named after its owner (``lee-a``), whose name is also in the
    owner's addresses. Whether the owner wrote or received a message tells more
    than any address.
    """
    mailbox = F.substring_index("source_folder", "/", 1)
    owner = F.regexp_replace(ascii_lower(mailbox), "-[^-]*$", "")
    people = {"from": "sender", "to": "recipients", "cc": "copied_recipients", "bcc": "blind_copied_recipients"}
    lower = {role: ascii_lower(F.coalesce(F.col(column), F.lit(""))) for role, column in people.items()}
    own = [F.concat(F.lit(f"own {role} "), text.contains(owner).cast("string")) for role, text in lower.items()]
    wrote = F.concat(F.lit("from "), mailbox, F.lit(" "), lower["from"])
    many = F.concat(F.lit("recipients "), F.floor(F.log2(F.size(F.split(lower["to"], ",")))).cast("string"))
    flags = [F.concat(F.lit(f"{flag} "), F.col(flag).cast("string")) for flag in ("is_forwarded", "is_chain")]
    subject = F.transform(body_terms(F.col("subject")), lambda word: F.concat(F.lit("subject "), word))
    return F.array_distinct(F.concat(F.array(mailbox, wrote, many, *own, *flags), subject, body_terms(F.col("body"))))


def train(filed: DataFrame, path: str) -> None:
    """Learn from all ``filed`` emails and save the model at ``path``, which must be new."""
    rows = filed.select(folder(F.col("source_folder")).alias("folder"), _clues().alias("clues"))
    labels = StringIndexer(inputCol="folder", outputCol="label", stringOrderType="frequencyDesc").fit(rows)
    steps = [
        labels,
        HashingTF(inputCol="clues", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(family="multinomial", regParam=0.05, maxIter=40, standardization=False),
        IndexToString(inputCol="prediction", outputCol="predicted_folder", labels=labels.labels),
    ]
    Pipeline(stages=steps).fit(rows).save(path)


def predict(emails: DataFrame, path: str) -> DataFrame:
    """``source_folder, folder, predicted_folder`` of every email, by the model saved at ``path``."""
    model = PipelineModel.load(path)
    rows = emails.select("source_folder", _clues().alias("clues"))
    for step in model.stages[1:]:  # the first one numbers the folders of filed mail
        rows = step.transform(rows)
    return rows.select("source_folder", folder(F.col("source_folder")).alias("folder"), "predicted_folder")
