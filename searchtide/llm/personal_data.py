"""Personal data in texts: fixed formats, plus spans chosen by boosted trees.

Four kinds are found: email addresses, IPv4 addresses, payment card numbers
and phone numbers. Spans that meet a kind's exact format are always reported.
High-recall generators also propose loosely formatted spans (a phone number
without its country code, a card number with dots, an address written with
"(at)"), one proposal for each kind they could be. Gradient-boosted trees
judge a proposal by its format and surroundings; a threshold per kind,
calibrated on held-out proposals, decides which are added.

Everything runs as Spark SQL expressions. The trained trees become one SQL
expression, so documents are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchtide.llm.sampling import uniform

KINDS = ("email", "ip", "card", "phone")

# Exact formats. Possessive repeats never backtrack, so long runs of digits or
# letters cost linear time and no stack.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){4}$"

# Every match of a number format, exact or loose, lies in one such stretch, so
# only these few short strings are searched for numbers, not the whole text.
NUMBER_STRETCH = r"[+(]{0,2}+[0-9][0-9\x20+().-]*+"

# Loose formats: who could be a number of any kind, and who an email address.
LOOSE_NUMBER = r"[+(]{0,2}+[0-9](?:[\x20().-]{0,2}+[0-9])++"
LOOSE_EMAIL = r"(?<!\S)[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\(dot\)|\[dot\])[A-Za-z0-9-]++)++"

HINTS = {
    "email": r"(?i)mail|contact|write|reply",
    "ip": r"(?i)\bip\b|host|server|address|client",
    "card": r"(?i)card|visa|master|amex|credit|pay",
    "phone": r"(?i)phone|tel\b|call|fax|mobile|cell",
}
CONTEXT_CHARS = 24

# Numbers that are no phone number in any spelling: plain runs without a trunk
# zero, decimals, thousands, spans of years and dates.
OTHER_NUMBER = (
    r"^(?:[1-9][0-9]*|[0-9]+\.[0-9]+|[0-9]{1,2}(?:[\x20.][0-9]{3})+|(?:19|20)[0-9]{2}[\x20-]{1,2}(?:19|20)[0-9]{2}"
    r"|(?:19|20)[0-9]{2}[.-][0-9]{1,2}[.-][0-9]{1,2}|[0-9]{1,2}[.-][0-9]{1,2}[.-](?:19|20)[0-9]{2})$"
)
HANDLE = r"\x20@[^\x20]"  # as in "thanks @some.name"


def no_spans() -> Column:
    return F.array().cast("array<struct<start: int, end: int, value: string>>")


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as array<struct<start, end, value>>.

    Offsets count characters; they add up the lengths of the matches and of
    the stretches between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def add(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.greatest(F.size(gaps) - 1, F.lit(0))), found, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    start = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))
    return F.aggregate(pairs, start, add)["spans"]


def number_spans(text: Column, pattern: str) -> Column:
    """``match_spans`` of a number format, searched only where digits are."""

    def shifted(stretch: Column) -> Column:
        inner = match_spans(stretch["value"], pattern)
        return F.transform(inner, lambda s: F.struct((s["start"] + stretch["start"]).alias("start"), (s["end"] + stretch["start"]).alias("end"), s["value"].alias("value")))

    found = F.flatten(F.transform(match_spans(text, NUMBER_STRETCH), shifted))
    return F.when(text.rlike("[0-9]"), found).otherwise(no_spans())


def email_spans(text: Column, pattern: str, signs: tuple[str, ...] = ("@",)) -> Column:
    """``match_spans`` of an address format, only where a text has such a sign."""
    present = F.lit(False)
    for sign in signs:
        present = present | text.contains(sign)
    return F.when(present, match_spans(text, pattern)).otherwise(no_spans())


def digit_count(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def luhn_valid(value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(F.lit(False))


def exact_spans(text: Column, kind: str) -> Column:
    """Spans that meet the exact format of ``kind``; failing matches are dropped."""
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(OCTETS),
        "card": lambda s: luhn_valid(s["value"]),
        "phone": lambda s: digit_count(s["value"]).between(10, 15),
    }
    search = email_spans if kind == "email" else number_spans
    return F.filter(search(text, FORMATS[kind]), checks[kind])


def proposals(text: Column) -> Column:
    """Every span that might be personal data, once for each kind it might be."""

    def propose(spans: Column, kinds: tuple[str, ...]) -> Column:
        def one(s: Column, kind: str) -> Column:
            return F.struct(
                F.lit(KINDS.index(kind)).alias("kind"),
                s["start"].alias("start"),
                s["end"].alias("end"),
                s["value"].alias("value"),
                F.substring(text, F.greatest(s["start"] - CONTEXT_CHARS + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT_CHARS))).alias("before"),
                F.substring(text, s["end"] + 1, F.lit(1)).alias("after"),
            )

        return F.flatten(F.transform(spans, lambda s: F.array(*(one(s, k) for k in kinds))))

    numbers = F.filter(number_spans(text, LOOSE_NUMBER), lambda s: digit_count(s["value"]).between(4, 24))
    addresses = email_spans(text, LOOSE_EMAIL, ("@", "(at)", "[at]"))
    alone = lambda p: ~p["before"].rlike("[0-9A-Za-z]$") & ~p["after"].rlike("[0-9A-Za-z]")
    return F.filter(F.concat(propose(addresses, ("email",)), propose(numbers, ("ip", "card", "phone"))), alone)


def features(p: Column) -> list[Column]:
    """Format and context of a proposal as numbers."""
    value, count = p["value"], lambda pattern: F.length(F.regexp_replace(p["value"], pattern, "")).cast("double")
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    lengths = F.transform(groups, F.length)
    hint = F.lit(False)
    for i, kind in enumerate(KINDS):
        hint = F.when(p["kind"] == i, p["before"].rlike(HINTS[kind])).otherwise(hint)
    number = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    return [
        *(number(p["kind"] == i) for i in range(len(KINDS))),
        count("[^0-9]"),
        count("[^.]"),
        count("[^ -]"),
        number(F.size(groups)),
        number(F.array_max(lengths)),
        number(F.array_min(lengths)),
        number(value.startswith("+")),
        number(value.contains("(")),
        number(value.rlike(OCTETS)),
        number(luhn_valid(value)),
        number(p["before"].rlike(r"[=:\"'#$/_-]\s?$")),
        number(p["after"].rlike(r"[\"'%$/_-]")),
        number(hint),
        number(value.rlike("[A-Za-z]{2}$")),
        number(value.rlike(HANDLE)),
    ]


@dataclass
class PersonalDataModel:
    """Boosted trees as nested tuples, and the least score for each kind.

    A tree is (feature, threshold, left, right) or a leaf's value.
    """

    trees: list = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, values: Column) -> Column:
        """Probability of a proposal from its array of feature values."""

        def branch(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            index, threshold, left, right = node
            return F.when(values[index] <= threshold, branch(left)).otherwise(branch(right))

        margin = F.lit(0.0)
        for tree in self.trees:
            margin = margin + branch(tree)
        return 1 / (1 + F.exp(-2 * margin))


def rewritten(p: Column) -> Column:
    """A proposal, and the looser ways in which people write the same value."""
    loose = (
        F.when(p["kind"] == 0, F.regexp_replace(p["value"], "@", " (at) "))
        .when(p["kind"] == 2, F.regexp_replace(F.regexp_replace(p["value"], "[^0-9]", ""), "([0-9]{4})(?=[0-9])", "$1."))
        .when(p["kind"] == 3, F.regexp_replace(p["value"], r"^\+[0-9]{1,3}[\x20.-]?", ""))
        .otherwise(p["value"])
    )
    return F.array(p, p.withField("value", loose))


def maybe_loose(p: Column) -> Column:
    """Whether a proposal could be its kind in a looser spelling.

    Without the exact format nothing tells whether it is, so such a proposal is
    no example of other text either.
    """
    value, digits = p["value"], F.regexp_replace(p["value"], "[^0-9]", "")
    address = F.regexp_replace(value, "[^0-9.]", "").rlike(OCTETS)
    grouped_card = value.rlike(r"^[+(]*(?:[0-9]{4}[\x20.-]{0,2}){4}") & luhn_valid(F.substring(digits, 1, 16))
    phone = F.length(digits).between(7, 15) & ~address & ~luhn_valid(value) & (~value.rlike(OTHER_NUMBER) | p["before"].rlike(HINTS["phone"]))
    return (
        F.when(p["kind"] == 0, value.rlike("[A-Za-z]{2}$") & ~value.rlike(HANDLE))
        .when(p["kind"] == 1, address)
        .when(p["kind"] == 2, grouped_card)
        .otherwise(phone)
    )


def train(documents: DataFrame, sample_documents: int = 20000, trees: int = 10, precision: float = 0.98) -> PersonalDataModel:
    """Fit the trees on proposals from at most about ``sample_documents`` texts.

    The exact formats label the proposals: those that meet their kind's format
    are personal data, in their own spelling and in looser ones. Those that
    could be a loose spelling stay without a label; all others are not personal
    data. A quarter of the proposals is held out to set the thresholds: the
    lowest score from which on at least ``precision`` of them are right. A kind
    without such a score gets no additions, nor does a corpus without examples.
    """
    texts = documents.select("doc_id", "text").where("text is not null")
    share = min(1.0, sample_documents / max(texts.count(), 1))
    proposed = texts.where(uniform("doc_id", seed=5) < share).select("doc_id", F.explode(proposals(F.col("text"))).alias("p"))
    exact = F.when(F.col("p.kind") == 0, F.col("p.value").rlike(f"^(?:{FORMATS['email']})$"))
    exact = exact.when(F.col("p.kind") == 1, F.col("p.value").rlike(OCTETS))
    exact = exact.when(F.col("p.kind") == 2, luhn_valid(F.col("p.value")))
    exact = exact.otherwise(F.col("p.value").rlike(rf"^(?:{FORMATS['phone']})$") & digit_count(F.col("p.value")).between(10, 15))
    labelled = proposed.withColumn("label", exact.cast("double")).where((F.col("label") == 1) | ~maybe_loose(F.col("p")))
    labelled = labelled.withColumn("p", F.explode(F.when(F.col("label") == 1, rewritten(F.col("p"))).otherwise(F.array("p"))))
    inputs = features(F.col("p"))
    names = [f"f{i}" for i in range(len(inputs))]
    rows = labelled.select("label", F.col("p.kind").alias("kind"), uniform("doc_id", "p.start", seed=6).alias("draw"), *(c.alias(n) for c, n in zip(inputs, names)))
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows.repartition(4)).checkpoint()
    fit = rows.where("draw < 0.75")
    if fit.select("label").distinct().count() < 2:
        return PersonalDataModel()
    fitted = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=1, cacheNodeIds=False).fit(fit)

    def nested(node, weight: float):
        if node.getClass().getSimpleName() == "LeafNode":
            return float(node.prediction() * weight)
        split = node.split()
        return split.featureIndex(), float(split.threshold()), nested(node.leftChild(), weight), nested(node.rightChild(), weight)

    model = PersonalDataModel([nested(t._java_obj.rootNode(), w) for t, w in zip(fitted.trees, fitted.treeWeights)])
    scored = rows.where("draw >= 0.75").select("kind", "label", F.floor(model.score(F.array(*names)) * 100).alias("score"))
    bins = scored.groupBy("kind", "score").agg(F.sum("label").alias("hits"), F.count("label").alias("all")).orderBy(F.desc("score")).collect()
    for i, kind in enumerate(KINDS):
        hits = total = 0
        for row in (b for b in bins if b["kind"] == i and b["score"] >= 50):
            hits, total = hits + row["hits"], total + row["all"]
            if total >= 5 and hits >= precision * total:
                model.thresholds[kind] = row["score"] / 100
    return model


def ranked(spans: Column, rank: int) -> Column:
    """Spans as structs that sort by start, then by their kind's rank."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))


def exact_personal_data(text: Column) -> Column:
    """The exact-format spans of all kinds, in order."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(ranked(exact_spans(text, kind), rank) for rank, kind in enumerate(KINDS))))


def personal_data(text: Column, model: PersonalDataModel) -> Column:
    """All spans of a text: array<struct<start, rank, end>>, in that order.

    ``rank`` is the position in KINDS. Null and empty texts give no spans.
    """
    text = F.coalesce(text, F.lit(""))
    exact = exact_personal_data(text)
    if not model.thresholds:
        return exact

    def chosen(p: Column) -> Column:
        least = F.lit(2.0)
        for kind, threshold in model.thresholds.items():
            least = F.when(p["kind"] == KINDS.index(kind), F.lit(threshold)).otherwise(least)
        scored = F.transform(F.array(F.array(*features(p))), model.score)
        return scored[0] >= least

    span = lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("rank"), p["end"].alias("end"))
    added = F.transform(F.filter(proposals(text), chosen), span)
    # A proposal that touches an exact span of its kind adds nothing.
    new = F.filter(added, lambda a: ~F.exists(exact, lambda e: (e["rank"] == a["rank"]) & (e["start"] < a["end"]) & (a["start"] < e["end"])))
    return F.array_sort(F.concat(exact, new))


def with_personal_data(documents: DataFrame, model: PersonalDataModel, name: str = "spans") -> DataFrame:
    """``documents`` with a column of all personal data spans of their text."""
    return documents.withColumn(name, personal_data(F.col("text"), model))


def redact(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``documents`` with every span replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans become one replacement, named after the first. n_chars,
    where present, is the new length. Null texts stay null.
    """
    tags = F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS))

    def cut(acc: Column, s: Column) -> Column:
        new = s["start"] >= acc["at"]
        parts = F.array(F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"]), tags[s["rank"]])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(new, F.concat(acc["parts"], parts)).otherwise(acc["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(F.col("_spans"), start, cut)
    rest = F.substring(F.col("text"), F.col("_done.at") + 1, F.length("text"))
    text = F.when(F.size("_spans") > 0, F.concat(F.array_join("_done.parts", ""), rest)).otherwise(F.col("text"))
    out = with_personal_data(documents, model, "_spans").withColumn("_done", done).withColumn("text", text)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(*documents.columns)
