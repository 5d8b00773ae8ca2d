import pytest
from pyspark.sql import functions as F

from mailyard.operators import identity as I


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.1/identity_labels.parquet")


def test_matcher_is_accurate_on_held_out_pairs(spark, labels, scratch):
    report = I.matcher_report(labels, f"{scratch}/model")
    truth = I.labelled_pairs(labels)
    scored = report.join(truth, "pair_id")
    assert scored.count() == truth.where(F.col("pair_id") % 5 == 0).count()
    accuracy = scored.agg(F.avg((F.col("predicted") == F.col("same_person")).cast("double"))).first()[0]
    assert accuracy >= 0.8


def test_matcher_ignores_address_order(spark, labels, scratch):
    pairs = I.labelled_pairs(labels)
    I.train_matcher(pairs.where(F.col("pair_id") % 5 != 0), f"{scratch}/model")
    swapped = pairs.select("pair_id", F.col("address_b").alias("address_a"), F.col("address_a").alias("address_b"), "same_person")
    a = I.score_pairs(pairs, f"{scratch}/model").select("pair_id", F.col("probability").alias("p"))
    b = I.score_pairs(swapped, f"{scratch}/model").select("pair_id", F.col("probability").alias("q"))
    assert a.join(b, "pair_id").agg(F.max(F.abs(F.col("p") - F.col("q")))).first()[0] <= 0.01


def test_labelled_persons_are_compared(spark, labels):
    same = I.labelled_pairs(labels).where("same_person and address_a != address_b")
    addresses = same.select(F.col("address_a").alias("email_address")).union(same.select("address_b")).distinct()
    links = I.candidate_links(addresses)
    linked = {frozenset(r) for r in links.collect()}
    groups = {}

    def root(x):
        while groups.get(x, x) != x:
            x = groups[x]
        return x

    for a, b in linked:
        groups[root(a)] = root(b)
    pairs = [(r.address_a, r.address_b) for r in same.collect()]
    assert sum(root(a) == root(b) for a, b in pairs) >= 0.9 * len(pairs)
    assert len(linked) <= 5 * addresses.count()


def test_every_domain_and_spelling_variant_is_compared(spark):
    # Made-up addresses.
    names = ["john.smith@aol.example", "john.smith@corp.example", "jsmith@corp.example", "john.smyth@corp.example", "joan.smith@corp.example", "john.smit@corp.example"]
    addresses = spark.createDataFrame([(name,) for name in names] + [(f"jo{a}{b}.smith@corp.example",) for a in "xyz" for b in "xyz"], "email_address string")
    linked = {frozenset(r) for r in I.candidate_links(addresses).collect()}
    aol, corp, short, smyth, joan, smit = names
    assert {frozenset(p) for p in [(aol, corp), (corp, short), (aol, short), (aol, smyth), (aol, smit)]} <= linked
    assert frozenset((smyth, joan)) not in linked
