"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with a check (octets, checksum, number of digits) find what is certain.
Broad generators then propose whatever looks similar, such as a phone number without
its country code or an address with "at" spelled out. Boosted trees judge each proposal
by its format and by the words around it, and only scores above a threshold that was
calibrated for precision become redactions. All of it runs inside Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.lineage import checkpointed
from tidemark.llm.training import held_out

KINDS = ("email", "ip", "card", "phone")

# Quantifiers are possessive where nothing behind them could need a character back:
# runs of any length are then read once and without recursion.
_LOCAL = r"A-Za-z0-9._%+-"
_PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_GATES = {"email": "@", "ip": ".", "phone": "+"}

# Generators: what they propose, and their expression.
_GENERATORS = {
    "email": rf"(?i)(?<![{_LOCAL}])[a-z0-9._-]{{2,64}}+(?: ?[(\[]at[)\]] ?| at )[a-z0-9-]{{2,64}}+(?: ?[(\[]dot[)\]] ?| dot |\.)[a-z]{{2,12}}+",
    "phone": r"(?<![0-9.+])\(?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+",
}
_CONTEXT = r"(?i)(?:phone|call|mobile|fax|tel|card|visa|contact|mail|write|reach|account)"

# What tells true proposals from false ones where no strict pattern does.
_DATE = r"^(?:(?:19|20)[0-9]{2}[ .-]{1,2}(?:19|20)?[0-9]{2}(?![0-9])|[0-9]{1,2}[ .-][0-9]{1,2}[ .-](?:19|20)[0-9]{2}(?![0-9]))"
_PHONE_FORMAT = r"^\([0-9]{1,5}\)|^\(?0[0-9]{1,4}[ ().-]|(?:^|[^0-9])[0-9]{3}[ .-]{1,2}[0-9]{4}$"
_PHONE_WORD = r"(?i)(?:phone|call|mobile|fax|tel)"
_SPELLED_OUT = r"(?i)[(\[]at[)\]]|[(\[]dot[)\]]| dot (?:com|org|net|edu|gov|info)$"
_MAIL_WORD = r"(?i)(?:contact|mail|write|reach)"
_NO_NAME = r"(?i)^(?:us|me|him|her|them|it|you|now|here|more|is|are|be|available) "

_FEATURES = ("digits", "length", "separators", "brackets", "groups", "hinted", "glued", "dotted")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the checksum of payment cards."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda x: x.cast("int"))
    doubled = F.transform(digits, lambda x, i: F.when(i % 2 == 0, x).when(x > 4, 2 * x - 9).otherwise(2 * x))
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + x) % 10 == 0


def _octets(value: Column) -> Column:
    """Whether all four parts are at most 255; leading zeros do not count."""
    parts = F.transform(F.split(value, r"\."), lambda x: F.ltrim(x, F.lit("0")))
    return F.forall(parts, lambda x: (F.length(x) < 3) | ((F.length(x) == 3) & (x <= "255")))


_CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": _octets,
    "card": lambda value: (F.length(_digits(value)) <= 19) & _luhn(value),
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}


def _matches(text: Column, pattern: str) -> Column:
    """All matches as (start, end, value), in characters from 0, end exclusive.

    Splitting at the same pattern gives what stands between the matches, and so
    the place of each.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("value"), F.slice(between, 1, F.size(found)).alias("before"))
    nothing = F.array().cast("array<struct<start: int, end: int, value: string>>")

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        match = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], match).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, place, lambda done: done["spans"])).otherwise(nothing)


def certain_spans(text: Column, kind: str) -> Column:
    """Matches of a strict pattern that pass its check; leftmost, without overlaps."""
    spans = F.filter(_matches(text, _PATTERNS[kind]), lambda x: _CHECKS[kind](x["value"]))
    if kind not in _GATES:
        return spans
    return F.when(text.contains(_GATES[kind]), spans).otherwise(F.array().cast("array<struct<start: int, end: int, value: string>>"))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"]))


def _before(text: Column, start: Column) -> Column:
    """The 24 characters before a place, or as many as there are."""
    return F.substring(text, F.greatest(F.lit(1), start - 23), F.least(F.lit(24), start))


def proposals(text: Column) -> Column:
    """Possible personal data with format and context features; proposals may overlap."""

    def described(kind: str) -> Callable[[Column], Column]:
        def describe(span: Column) -> Column:
            value, first = span["value"], span["start"]
            before = _before(text, first)
            after = F.substring(text, span["end"] + 1, F.lit(1))
            digits = F.length(_digits(value))
            features = {
                "digits": digits,
                "length": F.length(value),
                "separators": F.length(F.regexp_replace(value, "[^ .-]", "")),
                "brackets": F.length(F.regexp_replace(value, r"[^()\[\]]", "")),
                "groups": F.size(F.split(F.regexp_replace(value, r"^\D+", ""), r"\D+")),
                "hinted": before.rlike(_CONTEXT).cast("int"),
                "glued": (before.rlike(r"\w$") | after.rlike(r"\w")).cast("int"),
                "dotted": value.rlike(r"[0-9]\.[0-9]").cast("int"),
            }
            # Long numbers are cards, short ones phones.
            named = F.when(digits >= 13, "card").otherwise("phone") if kind == "phone" else F.lit(kind)
            columns = [features[name].cast("double").alias(name) for name in _FEATURES]
            return F.struct(named.alias("kind"), first.alias("start"), span["end"].alias("end"), *columns)

        return describe

    return F.concat(*(F.transform(_matches(text, pattern), described(kind)) for kind, pattern in _GENERATORS.items()))


def _truth(kind: Column, value: Column, before: Column, certain: Column) -> Column:
    """1 for proposals that are personal data, 0 for others, null where nothing decides it.

    A number that is written or announced like a phone number may be one without its
    country code, and a number too short for the strict pattern of cards may be one if it
    passes the checksum. An address is sure if its signs are spelled out in brackets or as
    "dot com"; a mere "at" behind a word such as "write" leaves it open.
    """
    digits = F.length(_digits(value))
    phone = (digits <= 15) & ~value.rlike(_DATE) & (value.rlike(_PHONE_FORMAT) | before.rlike(_PHONE_WORD))
    card = digits.between(13, 15) & _luhn(value)
    mail = before.rlike(_MAIL_WORD) & ~value.rlike(_NO_NAME)
    address = F.when(value.rlike(_SPELLED_OUT), 1.0).when(~mail, 0.0)
    return F.when(certain, 1.0).when(kind == "email", address).when(~(phone | card), 0.0)


class Model(NamedTuple):
    """Trees as nested (feature, threshold, left, right) or leaf values, and the least score to redact."""

    trees: list
    threshold: float


def _nodes(node) -> tuple | float:
    """A tree of Spark's model as nested tuples."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _nodes(node.leftChild()), _nodes(node.rightChild())


def _tree_value(tree: tuple | float, span: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, threshold, left, right = tree
    return F.when(span[_FEATURES[feature]] <= threshold, _tree_value(left, span)).otherwise(_tree_value(right, span))


def fit(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    precision: float = 0.95,
    trees: int = 8,
    depth: int = 3,
) -> Model:
    """Learn to judge proposals from those in all documents.

    A proposal that overlaps a certain span is a true one: the trees see neither
    checksums nor country codes, so what they learn carries over to data without
    them. Format and context decide about others; those that they leave open, such
    as phone numbers without country code, are no examples. The threshold is the lowest score from which at
    least ``precision`` of the proposals of a separate third of the documents are
    true. Without both kinds of examples, or if no score is that precise,
    nothing is added to the certain spans. Equal examples are combined into one that
    weighs as much, so what the trees learn from stays small.
    """
    texts = documents.select(held_out(key).alias("aside"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    certain = F.concat(*(certain_spans(F.col("body"), kind) for kind in KINDS))
    texts = texts.select("aside", "body", proposals(F.col("body")).alias("proposed"), certain.alias("certain"))
    examples = texts.select("aside", "body", F.explode("proposed").alias("p"), "certain")
    start, end = F.col("p.start"), F.col("p.end")
    value, before = F.substring("body", start + 1, end - start), _before(F.col("body"), start)
    label = _truth(F.col("p.kind"), value, before, _overlaps(F.col("p"), F.col("certain")))
    examples = examples.select("aside", "p.*", label.alias("label")).where("label is not null")
    alike = ["aside", "label", *_FEATURES]
    examples = examples.groupBy(*alike).agg(F.count("*").cast("double").alias("weight"))
    examples = checkpointed(examples.sortWithinPartitions(*alike))
    if examples.where(~F.col("aside")).select("label").distinct().count() < 2:
        return Model([], 1.0)
    vectors = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(examples)
    booster = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1, cacheNodeIds=False, weightCol="weight")
    trained: GBTClassificationModel = booster.fit(vectors.where(~F.col("aside")).select("features", "label", "weight"))
    scored = trained.transform(vectors.where("aside"))
    scored = scored.select(F.floor(vector_to_array("probability")[1] * 100).alias("score"), "label", "weight")
    true_weight = F.sum(F.col("label") * F.col("weight"))
    steps = scored.groupBy("score").agg(true_weight.alias("true"), F.sum("weight").alias("all")).collect()
    threshold, true, total = 1.0, 0.0, 0.0
    for step in sorted(steps, key=lambda x: -x["score"]):
        true, total = true + step["true"], total + step["all"]
        if true >= precision * total:
            threshold = step["score"] / 100
    weighted = zip(trained.trees, trained.treeWeights, strict=True)
    return Model([(weight, _nodes(tree._call_java("rootNode"))) for tree, weight in weighted], threshold)


def likely_spans(text: Column, model: Model) -> Column:
    """Proposals that the trees score at the threshold or above."""
    if not model.trees or model.threshold >= 1:
        return F.array().cast("array<struct<kind: string, start: int, end: int>>")

    def convincing(span: Column) -> Column:
        margin = sum((weight * _tree_value(tree, span) for weight, tree in model.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin)) >= model.threshold

    kept = F.filter(proposals(text), convincing)
    return F.transform(kept, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))


def with_personal_data(documents: DataFrame, model: Model, *, text: str = "text") -> DataFrame:
    """Add the certain spans of each kind (``email`` and so on) and the ``likely`` ones that overlap none.

    Null texts count as empty. Columns with these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = documents.withColumns({kind: certain_spans(body, kind) for kind in KINDS})
    certain = F.concat(*KINDS)
    return found.withColumn("likely", F.filter(likely_spans(body, model), lambda x: ~_overlaps(x, certain)))
