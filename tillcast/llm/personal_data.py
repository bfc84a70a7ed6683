"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (number ranges, digit counts, the Luhn checksum)
give the certain spans, which always count.  Generators with high recall then
propose further spans: addresses spelled with "(at)" and "(dot)", numbers
without a country code, and so on.  Where several numbers stand in a row, such as
a card and a date, each part of a card's or phone's shape is proposed as well, so
candidates may overlap.  Boosted trees judge each candidate by its
format and context, and it is added when its score reaches the threshold
calibrated for its kind.

The trees learn from the corpus itself.  Certain spans, also in the looser
spellings that the strict patterns miss, are the positive examples; dates and
candidates that fail the checks of their kind are the negative ones.  All other
candidates may be personal data, so the trees learn nothing from them.  The
fitted trees become column expressions, so every text is judged where it lies,
without a shuffle.

Positions count code points; ends are exclusive.  A null text is an empty one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Each pattern matches what its plain form does (leftmost, without overlaps)
# but never tries twice to start inside a run that it can't match.  That for
# cards skips runs with too few digits, which texts full of figures have many of.
_START = r"(?:\G|(?<![{0}]))"
CERTAIN = {
    "email": _START.format("A-Za-z0-9._%+-")
    + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _START.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Candidates: addresses with spelled-out signs, and numbers in groups or of card length.
LOOSE_ADDRESS = (
    _START.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++\x20?+(?:@|\((?i:at)\)|\[(?i:at)\])\x20?+"
    r"[A-Za-z0-9-]++(?:(?:\.|\x20?+[(\[](?i:dot)[)\]]\x20?+)[A-Za-z0-9-]++)++"
)
LOOSE_NUMBER = r"(?<![A-Za-z0-9])[+(]?+[0-9](?:[\x20().-]{0,2}+[0-9]){8,}+(?![A-Za-z0-9])"
# Parts of a longer run of numbers that are written as a card or phone: one is tried at
# the start of each group of digits, and ends with a group.
_CARD = (r"[0-9]{13,19}|[0-9]{4}([\x20-])[0-9]{4}\2[0-9]{4}\2[0-9]{4}"
         r"|[0-9]{4}([\x20-])[0-9]{6}\3[0-9]{5}")
_PHONE = (r"\([0-9]{3}\)\x20?[0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}([\x20.-])[0-9]{3}\4[0-9]{4}"
          r"|\+[0-9](?:[\x20().-]{0,2}[0-9]){8,14}")
_BETWEEN = r"[\x20().-]{1,2}"
NUMBER_PART = (
    rf"(?<![A-Za-z0-9])(?=({_CARD}|{_PHONE})(?![A-Za-z0-9]))"
    rf"(?:(?<=[0-9]{_BETWEEN})|(?=\1{_BETWEEN}[0-9]))[+(]?[0-9]++"
)
# Dates and plain numbers are neither.
_DATE = r"\A\(?(?:[0-9]{4}[-./][0-9]{1,2}[-./][0-9]{1,2}|[0-9]{1,2}[-./][0-9]{1,2}[-./][0-9]{4})(?![0-9])"
_PLAIN_NUMBER = r"\A[0-9]{1,12}\z"
_NO_DATA = f"{_PLAIN_NUMBER}|{_DATE}"

CONTEXT_CHARS = 24
CUES = r"(?i)\b(?:tel|phone|call|mobile|fax|card|visa|account|mail|contact|address|ip|host)\b"

# Bounds of the sample that the trees learn from, and their shape.
TRAINING_ROWS = 20_000
TREES = 10
DEPTH = 3
# Smallest precision of the added spans of a kind on examples kept for calibration.
PRECISION = 0.98

# Matches whose positions are worked out together.
CHUNK = 256

FEATURES = ("digits", "groups", "signs", "longest_group", "luhn", "brackets", "spelled", "dots",
            "cue", "joined", "kind")


def _given(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str, ahead: bool = False) -> Column:
    """Array of (start, end, found) of a pattern's matches in a text.

    With ``ahead``, a span is what the pattern's first group sees from the start of
    the match; it may go on after the match's end, so spans may overlap.
    Appending copies an array, so matches are walked in chunks, which are joined
    at the end: texts with very many matches take time in proportion.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    seen = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if ahead else found
    between = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["between"])
        span = F.struct(start.alias("start"), (start + F.length(item["seen"])).alias("end"),
                        item["seen"].alias("found"))
        return F.struct((start + F.length(item["found"])).alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def chunk_step(state: Column, chunk: Column) -> Column:
        walked = F.aggregate(chunk, F.struct(state["at"].alias("at"), empty.alias("spans")), step)
        return _given(walked, lambda part: F.struct(
            part["at"].alias("at"), F.array_append(state["chunks"], part["spans"]).alias("chunks")))

    def walk(items: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(1), F.size(items), F.lit(CHUNK)),
                             lambda first: F.slice(items, first, F.lit(CHUNK)))
        none = F.array().cast("array<array<struct<start:int,end:int,found:string>>>")
        return F.flatten(F.aggregate(
            chunks, F.struct(F.lit(0).alias("at"), none.alias("chunks")), chunk_step)["chunks"])

    items = F.filter(F.arrays_zip(found.alias("found"), seen.alias("seen"), between.alias("between")),
                     lambda item: item["found"].isNotNull())
    return F.when(F.size(found) > 0, _given(items, walk)).otherwise(empty)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid_spans(kind: str) -> Column:
    """The spans of a kind's column that pass its checks."""
    return F.filter(kind, lambda span: _valid(kind, span["found"]))


def _valid(kind: str, found: Column) -> Column:
    digits = _digits(found)
    if kind == "ip":
        return found.rlike(rf"\A{_PART}\.{_PART}\.{_PART}\.{_PART}\z")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def certain_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with an array column of certain spans for each kind."""
    text = F.coalesce("text", F.lit(""))
    spans = docs.withColumns({kind: _matches(text, CERTAIN[kind]) for kind in KINDS})
    return spans.withColumns({kind: _valid_spans(kind) for kind in KINDS})


def _shape(found: Column) -> Column:
    """Which kind of data a candidate would be."""
    return (
        F.when(found.rlike("[A-Za-z@]"), "email")
        .when(found.rlike(r"\A[0-9]+(\.[0-9]+){3}\z"), "ip")
        .when(F.length(_digits(found)) >= 13, "card")
        .otherwise("phone")
    )


def _candidates(text: Column, certain: list[Column], excluded: str = _NO_DATA) -> Column:
    """Loose matches that overlap no certain span, with their context."""
    proposed = F.concat(_matches(text, LOOSE_ADDRESS), _matches(text, LOOSE_NUMBER),
                        _matches(text, NUMBER_PART, ahead=True))
    known = F.concat(*certain)
    new = F.filter(proposed, lambda span: ~span["found"].rlike(excluded) & ~F.exists(
        known, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"])
    ))
    return F.transform(new, lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), span["found"].alias("found"),
        _before(text, span).alias("before"), _shape(span["found"]).alias("shape"),
    ))


def _refuted(candidate: Column) -> Column:
    """Whether a candidate is a date or fails the checks of its kind."""
    found, shape = candidate["found"], candidate["shape"]
    fails = reduce(lambda rest, kind: F.when(shape == kind, ~_valid(kind, found)).otherwise(rest),
                   KINDS, F.lit(False))
    return found.rlike(_DATE) | fails


def _before(text: Column, span: Column) -> Column:
    length = F.least(span["start"], F.lit(CONTEXT_CHARS))
    return F.substring(text, span["start"] - length + 1, length)


def _features(found: Column, before: Column, shape: Column) -> dict[str, Column]:
    """Format and context of a candidate as numbers, named as in FEATURES."""
    digits = _digits(found)
    groups = F.filter(F.split(found, "[^0-9]+"), lambda group: group != "")

    def count(pattern: str) -> Column:
        return F.length(found) - F.length(F.regexp_replace(found, pattern, ""))

    values = {
        "digits": F.length(digits),
        "groups": F.size(groups),
        "signs": count("[^0-9A-Za-z]"),
        "longest_group": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        "luhn": F.coalesce(F.call_function("luhn_check", digits), F.lit(False)).cast("int"),
        "brackets": count(r"[()\[\]]"),
        "spelled": found.rlike(r"(?i)[(\[](at|dot)[)\]]").cast("int"),
        "dots": count(r"\."),
        "cue": before.rlike(CUES).cast("int"),
        "joined": before.rlike(r"[^\s(]\z").cast("int"),
        "kind": F.array_position(F.array(*map(F.lit, KINDS)), shape),
    }
    return {name: values[name].cast("double") for name in FEATURES}


def _examples(spans: DataFrame) -> DataFrame:
    """Labelled candidates (label, shape, features...) of a bounded sample."""
    text = F.coalesce("text", F.lit(""))

    def certain(kind: str) -> Column:
        return F.transform(kind, lambda span: F.struct(
            span["found"].alias("found"), _before(text, span).alias("before"),
            F.lit(kind).alias("shape"), F.lit(1.0).alias("label")))

    loose = _candidates(text, [F.col(kind) for kind in KINDS], excluded=_PLAIN_NUMBER)
    refused = F.transform(F.filter(loose, _refuted), lambda span: F.struct(
        span["found"].alias("found"), span["before"].alias("before"),
        span["shape"].alias("shape"), F.lit(0.0).alias("label")))
    rows = (
        spans.select(F.explode(F.concat(*map(certain, KINDS), refused)).alias("example"))
        .select("example.*").where(F.length("found") <= 200)
        .orderBy(F.xxhash64("found", "before"), "label").limit(TRAINING_ROWS)
    )
    # The same data as people also write it: without a country code or with the
    # signs of an address spelled out.
    positive = F.col("label") == 1
    looser = F.when(
        positive & (F.col("shape") == "phone"),
        F.regexp_replace("found", r"\A\+[0-9]{1,3}[\x20.-]?", ""),
    ).when(
        positive & (F.col("shape") == "email"),
        F.regexp_replace(F.regexp_replace("found", "@", " (at) "), r"\.(?=[^.]*\z)", " (dot) "),
    )
    examples = rows.withColumn("found", F.explode(F.array_compact(F.array("found", looser))))
    return examples.select("label", "shape", F.xxhash64("found", "before").alias("order"), *(
        value.alias(name) for name, value in
        _features(F.col("found"), F.col("before"), F.col("shape")).items()
    ))


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as (weight, root node) and the threshold of each kind.

    A node is a leaf's value or (feature, threshold, left, right).
    """

    trees: tuple
    thresholds: dict[str, float]

    def accepts(self, candidate: Column) -> Column:
        features = _features(candidate["found"], candidate["before"], candidate["shape"])
        limit = reduce(
            lambda rest, item: F.when(candidate["shape"] == item[0], item[1]).otherwise(rest),
            self.thresholds.items(), F.lit(float("inf")),
        )
        return self.score(features) >= limit

    def score(self, features: dict[str, Column]) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(features[feature] <= threshold, value(left)).otherwise(value(right))

        return sum((value(root) * weight for weight, root in self.trees), F.lit(0.0))


def _node(node) -> float | tuple:
    """A fitted tree's node, read from the JVM object."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return (FEATURES[split.featureIndex()], float(split.threshold()),
            _node(node.leftChild()), _node(node.rightChild()))


def fit_spans(spans: DataFrame) -> SpanModel:
    """Fit and calibrate the trees on texts whose certain spans are known.

    A quarter of the examples is kept for calibration: from the threshold of a
    kind on, at least PRECISION of them are positive.  It lies halfway to the
    next lower score, and never below even odds.
    Without positive and negative examples there is nothing to learn, and no
    candidate is accepted.
    """
    examples = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        _examples(spans)
    ).persist()
    try:
        kept = F.pmod("order", F.lit(4)) == 0
        training = examples.where(~kept)
        if training.select("label").distinct().count() < 2:
            return SpanModel((), {})
        fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(training)
        trees = tuple(
            (weight, _node(tree._java_obj.rootNode()))
            for weight, tree in zip(fitted.treeWeights, fitted.trees, strict=True)
        )
        model = SpanModel(trees, {})
        scored = examples.where(kept).select(
            "shape", "label", model.score({name: F.col(name) for name in FEATURES}).alias("score")
        ).groupBy("shape", "score").agg(F.sum("label").alias("right"), F.count("*").alias("all"))
        # At most one row per leaf combination and kind, from a bounded sample.
        levels: dict[str, list] = {}
        for row in scored.orderBy(F.desc("score")).collect():
            levels.setdefault(row["shape"], []).append(row)
        thresholds = {}
        for shape, rows in levels.items():
            right = total = 0
            lower = [row["score"] for row in rows[1:]] + [0.0]
            for row, below in zip(rows, lower, strict=True):
                right, total = right + row["right"], total + row["all"]
                if right >= PRECISION * total and row["score"] > 0:
                    thresholds[shape] = max(0.0, (row["score"] + below) / 2 if below > 0 else 0.0)
        return SpanModel(trees, thresholds)
    finally:
        examples.unpersist()


def find_spans(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``docs`` with array columns of certain spans per kind and of ``added`` ones.

    Without a model, one is fitted on ``docs``.  The columns are named for the
    kinds, so ``docs`` must have none of these names.  Added spans may overlap
    each other, but no certain one.
    """
    spans = certain_spans(docs)
    model = model or fit_spans(spans)
    text = F.coalesce("text", F.lit(""))
    if not model.trees:
        return spans.withColumn("added", F.filter(
            _candidates(text, [F.col(kind) for kind in KINDS]), lambda _: F.lit(False)))
    return spans.withColumn(
        "candidates", _candidates(text, [F.col(kind) for kind in KINDS])
    ).withColumn("added", F.filter("candidates", model.accepts)).drop("candidates")


def _listed(kind: str, spans: Column) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"])))
    return F.transform(ordered, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Personal data of every row (doc_id, text): counts, and spans as text.

    Counts and ``base_sha256`` cover the certain spans, ``spans`` all of them.
    """
    found = find_spans(docs.select("doc_id", "text"))

    def added(kind: str) -> Column:
        return F.filter("added", lambda span: span["shape"] == kind)

    def plain(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    certain = F.concat(*(_listed(kind, F.col(kind)) for kind in KINDS))
    every = F.concat(*(
        _listed(kind, F.concat(plain(F.col(kind)), plain(added(kind)))) for kind in KINDS
    ))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.array_join(certain, ","), 256).alias("base_sha256"),
        F.array_join(every, ",").alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of its text replaced by its kind, as ``[EMAIL]``.

    Overlapping spans become one replacement, named for the first.
    """
    work = docs.select(F.struct(*docs.columns).alias("row"), F.col("text"))
    found = find_spans(work)

    def marked(spans: Column, kind: Column | None = None) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"),
            F.upper(s["shape"] if kind is None else kind).alias("kind")))

    spans = F.array_sort(F.concat(
        *(marked(F.col(kind), F.lit(kind)) for kind in KINDS), marked(F.col("added"))
    ))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        new = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(new, F.concat(state["out"], between, F.lit("["), span["kind"], F.lit("]")))
            .otherwise(state["out"]).alias("out"),
        )

    clean = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
        lambda state: F.concat(state["out"], F.substring(
            F.col("text"), state["at"] + 1, F.length("text"))),
    )
    text = F.when(F.size(spans) > 0, clean).otherwise(F.col("text"))
    return found.select("row", text.alias("clean")).select(*(
        F.col("clean").alias("text") if name == "text" else F.col("row")[name].alias(name)
        for name in docs.columns
    ))
