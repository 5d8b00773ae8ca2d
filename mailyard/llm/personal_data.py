"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Standard forms (``joe@mail.example.com``, ``+44 20 7946 0000``) that pass their
check are always reported. Other forms (``joe (at) mail.example.com``,
``(020) 794-6000``) may be something else, so several weak labelers vote on
them: the checks, lists of known endings and issuers, and words nearby.
Expectation maximisation over the votes of all spans, standard ones included,
estimates how far each labeler can be trusted. The resulting labels train a
logistic regression that decides on every other form.

Texts are read once, in built-in expressions. What is found in them is written
to the shared folder, and only counts of equal votes are trained on.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.session import materialize, run_dir

KINDS = ["email", "ip", "card", "phone"]

#: Standard forms. Possessive repeats never match anything else here, and need no stack on long runs.
STANDARD = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Other forms. None can begin before a standard form and reach into it.
OTHER = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++"
    r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++(?![A-Za-z0-9._%+@-])",
    "ip": r"(?<![0-9A-Za-z:.])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Za-z:.])",
    "card": r"(?<![0-9A-Za-z./_-])(?<![0-9]\x20)[0-9]{4}(?:([./_])[0-9]{4})(?:\1[0-9]{4}){2}(?![0-9A-Za-z]|[\x20./_-][0-9])",
    "phone": r"(?<![0-9A-Za-z.(/+-])(?<![0-9)]\x20)(?:\([0-9]{2,5}\)\x20?|[0-9]{3,5}[\x20/.-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9A-Za-z]|[\x20.-][0-9])",
}
#: What only the standard form of a kind contains or lacks.
_IS_STANDARD = {"email": "@", "ip": r"\.", "card": "^[^./_]*$", "phone": r"^\+"}

#: Words that speak for a kind when they stand shortly before a span.
CUES = {
    "email": "e-?mail|mail|contact|write|correo|adresse|courriel",
    "ip": "ip|host|server|address|login|adresse|servidor",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|call|tel|fax|mobile|cell|whatsapp|telefon|tél|teléfono|anruf|appelez|llame",
}
#: Words that speak for some other number or name.
OTHER_CUES = "isbn|issn|order|invoice|version|page|serial|token|sku|item|part|figure|table|chapter|section|law|case"
#: Endings of host names, and first digits of card issuers.
KNOWN = {
    "email": r"(?i)\b(?:com|org|net|edu|gov|info|biz|io|[a-z]{2})$",
    "ip": r"^(?!0+\.|10\.|127\.|192\.168\.|169\.254\.|22[4-9]\.|2[3-5][0-9]\.|0*:|fe80|FE80)",
    "card": "^(?:4|5[1-5]|2[2-7]|3[47]|6[05])",
    "phone": r"^(?:\+[1-9]|\(?0|\(?[2-9][0-9]{2}\D)",
}
#: The labelers. ``form`` only speaks for a span, ``valid`` and ``alone`` only against it, ``known`` and ``cue`` do both.
VOTES = ["form", "valid", "known", "cue", "alone"]
#: Share of other forms taken to be personal data before any vote. It is not estimated: a few equal spans would confirm each other.
OTHER_SHARE = 0.2
#: A span of another form is reported from this probability on.
SURE = 0.9


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once although lambdas in ``use`` read it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_totals(sizes: Column) -> Column:
    """For an array of numbers: the sum up to and including each, in blocks so that long arrays stay cheap."""

    def totals(numbers: Column, start: Column) -> Column:
        """``start``, then the sums up to each number."""
        return F.aggregate(numbers, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def in_blocks(sizes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / 256).cast("int")), lambda i: F.slice(sizes, i * 256 + 1, 256))

    def joined(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, x: a + x))
        return _once(totals(sums, F.lit(0)), lambda starts: F.flatten(F.transform(blocks, lambda block, i: F.slice(totals(block, F.get(starts, i)), 2, 256))))

    return _once(sizes, lambda sizes: _once(in_blocks(sizes), joined))


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    reverse = F.split(F.reverse(digits), "")
    value = F.transform(reverse, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)))
    return F.aggregate(value, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    """Whether a span passes the check of its kind."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = F.transform(F.split(found, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) < F.when(F.ltrim(p, F.lit("0")) > "255", 3).otherwise(4))
        return found.contains(":") | F.forall(part, lambda ok: ok)
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)


def _vote(yes: Column | bool, no: Column | bool) -> Column:
    return F.when(F.lit(no), -1).when(F.lit(yes), 1).otherwise(0)


def _voted(kind: str, matches: Column, gaps: Column, ends: Column) -> Column:
    """The spans of one kind in order, each with its votes."""

    def span(found: Column, i: Column) -> Column:
        before, after = F.right(F.get(gaps, i), F.lit(40)), F.left(F.get(gaps, i + 1), F.lit(1))
        valid, known = _valid(kind, found), found.rlike(KNOWN[kind])
        cue, other = before.rlike(rf"(?i)\b(?:{CUES[kind]})\b"), before.rlike(rf"(?i)\b(?:{OTHER_CUES})\b\W*$")
        glued = before.rlike("[A-Za-z0-9_=#]$") | after.rlike("[A-Za-z0-9_]")
        standard = found.rlike(_IS_STANDARD[kind])
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            (F.get(ends, i) - F.length(found)).alias("start"),
            F.get(ends, i).alias("end"),
            standard.alias("standard"),
            _vote(standard & valid, False).alias("form"),
            _vote(False, ~valid).alias("valid"),
            _vote(known, ~known).alias("known"),
            _vote(cue, other).alias("cue"),
            _vote(False, glued).alias("alone"),
        )

    return F.transform(matches, span)


def candidates(docs: DataFrame, keys: list[str | Column], text: str = "text") -> DataFrame:
    """``keys`` as struct ``row``, and ``spans``: all standard and other forms in each text, with the labelers' votes.

    A split at the pattern that finds the spans gives the text between them,
    and so their places.
    """
    found = docs.select(F.struct(*keys).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    patterns = {kind: f"{OTHER[kind]}|{STANDARD[kind]}" for kind in KINDS}
    found = found.select("row", "text", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(kind) for kind, p in patterns.items()])
    gaps = [F.when(F.size(kind) > 0, F.split("text", p, -1)).alias(f"{kind}_gaps") for kind, p in patterns.items()]
    found = found.select("row", *KINDS, *gaps)

    def ends(kind: str) -> Column:
        between = F.col(f"{kind}_gaps")
        return _running_totals(F.transform(kind, lambda m, i: F.length(m) + F.length(F.get(between, i)))).alias(f"{kind}_ends")

    found = found.select("*", *[ends(kind) for kind in KINDS])
    voted = [_voted(kind, F.col(kind), F.col(f"{kind}_gaps"), F.col(f"{kind}_ends")) for kind in KINDS]
    return found.select("row", F.concat(*voted).alias("spans"))


def reliabilities(counts: list[tuple[tuple[int, bool], tuple[int, ...], int]], rounds: int = 100) -> dict:
    """How votes fall on true and false spans, by expectation maximisation.

    ``counts`` holds ``(kind, standard), votes, n``. Returned are log odds:
    one for each group ``(kind, standard)``, and one for each kind, labeler and
    vote. All begin as the votes of labelers that are right four times in five,
    which weighs as much as ten spans; so without evidence they stay there.
    """
    believed = {-1: (0.1, 0.5), 0: (0.4, 0.4), 1: (0.5, 0.1)}  # share of a vote among true and among false spans
    groups = {group for group, _, _ in counts}
    places = list(product(range(len(KINDS)), range(len(VOTES)), believed))
    fixed = {group: math.log(OTHER_SHARE / (1 - OTHER_SHARE)) for group in groups if not group[1]}
    odds = dict.fromkeys(groups, 0.0) | fixed | {(k, i, v): math.log(believed[v][0] / believed[v][1]) for k, i, v in places}
    for _ in range(rounds):
        seen = {(k, i, v): [10 * believed[v][0], 10 * believed[v][1]] for k, i, v in places}
        totals = {group: [5.0, 5.0] for group in groups}
        for group, votes, n in counts:
            true = n * probability(odds, group, votes)
            for place in [group, *((group[0], i, v) for i, v in enumerate(votes))]:
                entry = totals[place] if place in totals else seen[place]
                entry[0] += true
                entry[1] += n - true
        sums = {(k, i, y): sum(seen[k, i, v][y] for v in believed) for k, i, v in places for y in (0, 1)}
        new = {group: math.log(a / b) for group, (a, b) in totals.items()} | fixed
        new |= {(k, i, v): math.log(seen[k, i, v][0] / sums[k, i, 0] / (seen[k, i, v][1] / sums[k, i, 1])) for k, i, v in places}
        moved = max(abs(new[p] - odds[p]) for p in new)
        odds = new
        if moved < 1e-6:
            break
    return odds


def probability(odds: dict, group: tuple[int, bool], votes: tuple[int, ...]) -> float:
    """Probability that a span with these votes is personal data."""
    total = odds[group] + sum(odds[group[0], i, v] for i, v in enumerate(votes))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _features(span: Column) -> list[Column]:
    kinds = [F.when(span["kind"] == k, 1.0).otherwise(0.0) for k in range(len(KINDS))]
    return kinds + [F.when(span["kind"] == k, span[vote]).otherwise(0).cast("double") for k in range(len(KINDS)) for vote in VOTES]


def train(found: DataFrame) -> list[float] | None:
    """Intercept and weights of a classifier of other forms, or None if there are none.

    The labelers' reliabilities come from all ``spans``.
    Spans with equal votes are one row with a weight, so that training does
    not grow with the corpus.
    """
    votes = found.select(F.explode("spans").alias("span")).groupBy("span.kind", "span.standard", *[f"span.{v}" for v in VOTES])
    rows = votes.agg(F.count("*").alias("n")).collect()
    if all(r.standard for r in rows):
        return None
    counts = [((r.kind, r.standard), tuple(r[v] for v in VOTES), r.n) for r in rows]
    odds = reliabilities(counts)
    labelled = [
        (group[0], *votes, label, n * abs(1 - label - probability(odds, group, votes)))
        for group, votes, n in counts
        if not group[1]
        for label in (0.0, 1.0)
    ]
    schema = "kind int, " + "".join(f"{v} int, " for v in VOTES) + "label double, weight double"
    table = found.sparkSession.createDataFrame(labelled, schema).coalesce(1)
    named = {f"f{i}": column for i, column in enumerate(_features(F.struct("kind", *VOTES)))}
    assembled = VectorAssembler(inputCols=list(named), outputCol="features").transform(table.withColumns(named))
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(assembled)
    return [model.intercept, *model.coefficients]


def find(docs: DataFrame, keys: list[str | Column], text: str = "text") -> DataFrame:
    """The row of ``keys`` as struct ``row``, its ``standard`` spans and ``all`` spans.

    Spans are ``kind`` (place in ``KINDS``), ``start`` and ``end`` in code
    points, the end exclusive, sorted. NULL and empty texts have none.
    """
    found = materialize(candidates(docs, keys, text), f"{run_dir(docs.sparkSession, 'personal_data')}/spans")
    weights = train(found)

    def sure(span: Column) -> Column:
        if weights is None:
            return F.lit(False)
        score = sum((F.lit(float(w)) * x for w, x in zip(weights[1:], _features(span), strict=True)), F.lit(float(weights[0])))
        return ~span["standard"] & (score >= math.log(SURE / (1 - SURE)))

    def places(keep) -> Column:
        return F.array_sort(F.transform(F.filter("spans", keep), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))

    def passed(span: Column) -> Column:
        return span["form"] == 1

    return found.select("row", places(passed).alias("standard"), places(lambda s: passed(s) | sure(s)).alias("all"))


def written(spans: str) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
