"""Identity matching: do two addresses belong to one person?

A logistic-regression pipeline learns from reviewed address pairs. Every
feature is a symmetric function of the two addresses (equalities, distances
and set overlaps), so swapping the addresses never changes a score. The
pipeline is saved and scoring always loads the saved model.

Grouping directory addresses into persons never compares all pairs. Addresses
with the same letters before the ``@`` meet the least of them; each such
spelling meets its own abbreviations (``john.smith``: ``jsmith``, ``smith``)
and its neighbour among the spellings with one abbreviation. Persons are the
connected components of the accepted links.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.schemas import DEFAULT_DOMAIN

FEATURES = [
    "same_local",
    "local_distance",
    "surname_match",
    "initial_match",
    "same_domain",
    "internal_count",
    "trigram_overlap",
]

# Pairs whose pair_id is divisible by this are held out for testing.
HOLD_OUT_EVERY = 5


def _local(address: Column) -> Column:
    return F.lower(F.regexp_replace(F.trim(address), "@[^@]*$", ""))


def _domain(address: Column) -> Column:
    return F.lower(F.regexp_extract(F.trim(address), "@([^@]*)$", 1))


def _letters(local: Column) -> Column:
    return F.regexp_replace(local, "[^a-z]", "")


def _last_token(local: Column) -> Column:
    return F.element_at(F.split(local, "[._-]"), -1)


def _internal(domain: Column, internal: str) -> Column:
    d = internal.lower()
    return ((domain == d) | domain.endswith("." + d)).cast("int")


def _trigrams(s: Column) -> Column:
    padded = F.concat(F.lit("^"), s, F.lit("$"))
    n = F.greatest(F.length(padded) - 2, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(padded, i, 3)))


def pair_features(pairs: DataFrame, a: str = "address_a", b: str = "address_b", domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Add the symmetric features of each address pair."""
    parts = pairs.select(
        "*",
        _local(F.col(a)).alias("_la"),
        _local(F.col(b)).alias("_lb"),
        _domain(F.col(a)).alias("_da"),
        _domain(F.col(b)).alias("_db"),
    ).select(
        "*",
        _letters(F.col("_la")).alias("_xa"),
        _letters(F.col("_lb")).alias("_xb"),
        _last_token(F.col("_la")).alias("_ta"),
        _last_token(F.col("_lb")).alias("_tb"),
    ).select("*", _trigrams(F.col("_la")).alias("_ga"), _trigrams(F.col("_lb")).alias("_gb"))
    longest = F.greatest(F.length("_xa"), F.length("_xb"), F.lit(1))
    features = parts.select(
        "*",
        (F.col("_la") == F.col("_lb")).cast("double").alias("same_local"),
        (F.levenshtein("_xa", "_xb") / longest).cast("double").alias("local_distance"),
        (
            ((F.length("_ta") >= 3) & F.col("_lb").endswith(F.col("_ta")))
            | ((F.length("_tb") >= 3) & F.col("_la").endswith(F.col("_tb")))
        ).cast("double").alias("surname_match"),
        (F.substring("_la", 1, 1) == F.substring("_lb", 1, 1)).cast("double").alias("initial_match"),
        (F.substring_index("_da", ".", -2) == F.substring_index("_db", ".", -2)).cast("double").alias("same_domain"),
        (_internal(F.col("_da"), domain) + _internal(F.col("_db"), domain)).cast("double").alias("internal_count"),
        (
            F.size(F.array_intersect("_ga", "_gb")) / F.greatest(F.size(F.array_union("_ga", "_gb")), F.lit(1))
        ).cast("double").alias("trigram_overlap"),
    )
    return features.drop("_la", "_lb", "_da", "_db", "_xa", "_xb", "_ta", "_tb", "_ga", "_gb")


def labelled_pairs(labels: DataFrame) -> DataFrame:
    """One row per pair_id (repeated rows are copies of one review)."""
    return labels.dropDuplicates(["pair_id"]).select("pair_id", "address_a", "address_b", "same_person")


def held_out() -> Column:
    """Whether a labelled pair is kept for testing."""
    return F.col("pair_id") % HOLD_OUT_EVERY == 0


def train_matcher(train: DataFrame, path: str, domain: str = DEFAULT_DOMAIN) -> PipelineModel:
    """Fit the matcher on labelled pairs and save it at ``path``."""
    data = pair_features(train, domain=domain).withColumn("label", F.col("same_person").cast("double"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(data)
    model.write().overwrite().save(path)
    return model


def score_pairs(pairs: DataFrame, model_path: str, a: str = "address_a", b: str = "address_b", domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Score pairs with the saved matcher: adds ``probability`` and ``predicted``."""
    model = PipelineModel.load(model_path)
    scored = model.transform(pair_features(pairs, a, b, domain))
    keep = [c for c in pairs.columns]
    return scored.select(
        *keep, vector_to_array("probability")[1].alias("probability")
    ).withColumn("predicted", F.col("probability") >= 0.5)


def matcher_report(labels: DataFrame, model_path: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Train on the kept pairs, save, reload and score the held-out pairs."""
    pairs = labelled_pairs(labels)
    train_matcher(pairs.where(~held_out()), model_path, domain)
    return score_pairs(pairs.where(held_out()), model_path, domain=domain).select("pair_id", "probability", "predicted")


def candidate_links(addresses: DataFrame) -> DataFrame:
    """``email_address, representative``: the pairs to score, a few for each address.

    A spelling is the letters of the local part, or all of it if there are
    none. It has one representative in each domain, and its least address
    stands for it everywhere. A spelling meets every abbreviation of itself
    that occurs, in its own domain as well as by their least addresses, and
    every other full name that differs in one letter. The number of spellings
    one letter apart is bounded by the alphabet, however many addresses share
    a surname.
    """
    local = _local(F.col("email_address"))
    names = F.split(F.coalesce(F.nullif(F.btrim(F.regexp_replace(local, "[^a-z]+", " ")), F.lit("")), local), " ")
    domain = F.lower(F.substring_index("email_address", "@", -1)).alias("domain")
    spelt = addresses.select("email_address", F.array_join(names, "").alias("spelling"), names.alias("names"), domain)
    first = F.min(F.struct("email_address", "names")).alias("first")
    in_domain = spelt.groupBy("spelling", "domain").agg(first).select("spelling", "domain", "first.*")
    spellings = in_domain.groupBy("spelling").agg(first).select("spelling", "first.*")

    stands_for = F.col("email_address").alias("representative")
    same = spelt.join(in_domain.select("spelling", "domain", stands_for), ["spelling", "domain"])
    elsewhere = in_domain.join(spellings.select("spelling", stands_for), "spelling")
    surname, full = F.element_at("names", -1), F.size("names") > 1
    initialled = F.concat(F.substring(F.element_at("names", 1), 1, 1), surname)
    shorter = F.array(
        F.when(full, initialled),
        F.when(full, F.concat(F.element_at("names", 1), surname)),
        F.when(full, surname).otherwise(F.substring("spelling", 2, 1 << 20)),
    )
    short = F.explode(F.array_distinct(F.array_compact(shorter))).alias("short")
    pair = ["email_address", "representative"]
    found = same.select(*pair).union(elsewhere.select(*pair))
    for each, place in ((in_domain, ["domain"]), (spellings, [])):
        abbreviations = each.select(F.col("spelling").alias("short"), *place, stands_for)
        found = found.union(each.select("email_address", *place, short).join(abbreviations, ["short", *place]).select(*pair))
    letters = F.sequence(F.lit(1), F.length("spelling"))
    less = F.transform(letters, lambda i: F.concat(F.substring("spelling", F.lit(1), i - 1), F.substring("spelling", i + 1, F.length("spelling"))))
    variants = spellings.where(full).select("email_address", F.explode(F.array_distinct(F.concat(less, F.array("spelling")))).alias("variant"))
    others = variants.select("variant", stands_for)
    found = found.union(variants.join(others, "variant").where("email_address > representative").select(*pair))
    return found.where("email_address != representative").distinct()


def person_clusters(users: DataFrame, model_path: str, domain: str = DEFAULT_DOMAIN, components=None) -> DataFrame:
    """``email_address, person``: the least address of its matched group."""
    addresses = users.select("email_address").where(F.col("email_address").isNotNull()).distinct()
    links = score_pairs(candidate_links(addresses), model_path, "email_address", "representative", domain)
    accepted = links.where("predicted").select(
        F.col("email_address").alias("sender"), F.col("representative").alias("recipient"), F.lit("link").alias("source_folder")
    )
    self_edges = addresses.select(
        F.col("email_address").alias("sender"), F.col("email_address").alias("recipient"), F.lit("self").alias("source_folder")
    )
    groups = components(accepted.unionByName(self_edges))
    return groups.select("address", F.col("component").alias("person")).withColumnRenamed("address", "email_address")
