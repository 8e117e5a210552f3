"""Finding secrets in texts, and weak candidates that become likely next to their missing parts.

Three kinds of strings are reported wherever they occur: values assigned to names like `password`,
cloud access identifiers, and long hexadecimal strings. Credentials of several parts are harder to
tell: a random-looking string, an identifier or a service address alone means little. Those weak
parts are reported only where at most `SCOPE` characters lie between them and complementary parts.
They are found by an interval join: texts are divided into cells as long as the scope, and each cell keeps
per kind the first and last start and the first and last end of a part. That is enough to tell whether
a part has a partner that ends shortly before it or starts shortly behind it. Strings that overlap
never complete each other. Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochal.session import Scratch

# Kinds reported alone: name, pattern, the group whose length counts, the least length.
STRONG = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    ("access", r"(AKIA[A-Z0-9]{14,})", 1, 18),
    ("hex", r"([0-9a-f]{16,})", 1, 16),
]
# Weak parts: name, what it is a part of a credential as, pattern.
WEAK = [
    ("secret_value", "secret", r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}+={0,2}(?![A-Za-z0-9+/=_-])"),
    ("identifier", "identifier", r"""(?i:client_?id|account|user(?:name)?|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""),
    ("endpoint", "endpoint", r"""(?i:(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]{4,}|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{4,})"""),
]
# What a strong kind can complete.
ROLES = {"assign": "secret", "hex": "secret", "access": "identifier"}
SCOPE = 200
RUN = 200


def _spans(text: Column, name: str, pattern: str, group: int, least: int) -> Column:
    """The pattern's matches as (start, end, kind), in code points, if the group is long enough.

    The text between matches gives their positions: each starts after all earlier ones and all that
    lies between them. Matches are added up in runs of `RUN`, so that a long list is seldom copied."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(min(group, 1)))
    fields = [F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"), F.transform(whole, F.char_length).alias("width")]
    if group > 1:
        fields.append(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.char_length).alias("length"))
    length = "length" if group > 1 else "width"

    def placed(reached: Column, steps: Column) -> Column:
        """The spans of matches in a row, the first of which begins `gap` after `reached`."""
        before = F.struct(reached.alias("start"), reached.alias("end"), F.lit(0).alias("length"))

        def add(found: Column, s: Column) -> Column:
            start = F.element_at(found, -1)["end"] + s["gap"]
            return F.concat(found, F.array(F.struct(start.alias("start"), (start + s["width"]).alias("end"), s[length].alias("length"))))

        return F.slice(F.aggregate(steps, F.array(before), add), 2, RUN)

    def all_placed(steps: Column) -> Column:
        none = F.array().cast("array<struct<start:int,end:int,length:int>>")
        # the last gap is what follows the last match
        runs = F.transform(F.sequence(F.lit(0), F.size(steps) - 1, F.lit(RUN)), lambda i: F.slice(steps, i + 1, F.least(F.lit(RUN), F.size(steps) - 1 - i)))
        return F.aggregate(runs, none, lambda found, run: F.concat(found, placed(F.coalesce(F.try_element_at(found, F.lit(-1))["end"], F.lit(0)), run)))

    # as an argument of a function, the list is worked out once
    spans = F.transform(F.array(F.arrays_zip(*fields)), all_placed)[0]
    return F.transform(F.filter(spans, lambda m: m["length"] >= least), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(name).alias("kind")))


def scan_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, `strong` and `weak`, arrays of (start, end, kind) by start.

    A missing text counts as empty and has no spans. Repeated rows give repeated results. Other
    columns are not read. Positions are code points from 0, the end not included."""
    scratch = Scratch(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")

    def spans(name: str, pattern: str, group: int = 0, least: int = 1) -> Column:
        # most texts have no match, which one search tells
        return F.when(body.rlike(pattern), _spans(body, name, pattern, group, least)).otherwise(none)

    strong = F.concat(*[spans(*s) for s in STRONG])
    weak = F.concat(*[spans(name, pattern) for name, _, pattern in WEAK])
    found = scratch.save(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), strong.alias("strong"), weak.alias("weak")))
    roles = F.create_map(*[F.lit(x) for x in [*sum(ROLES.items(), ()), *sum(((n, r) for n, r, _ in WEAK), ())]])
    parts = found.where(F.size("weak") > 0).select("row", F.inline(F.concat("strong", "weak"))).withColumn("role", roles[F.col("kind")])
    cell = lambda place: F.floor(place / SCOPE)
    edge = lambda name: F.struct(F.lit(name).alias("edge"), cell(F.col(name)).alias("cell"), F.col(name).alias("place"))
    edges = parts.select("row", F.col("role").alias("other"), F.inline(F.array(edge("start"), edge("end"))))
    cells = edges.groupBy("row", "other", "edge", "cell").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    # where a partner may end before the part, or start behind it
    near = lambda name, at: F.struct(F.lit(name).alias("edge"), at.alias("cell"))
    start, end = cell(F.col("start")), cell(F.col("end"))
    places = F.array(near("end", start - 1), near("end", start), near("start", end), near("start", end + 1))
    ends_before = F.when(F.col("cell") == start, F.col("first") <= F.col("start")).otherwise(F.col("last") >= F.col("start") - SCOPE)
    starts_behind = F.when(F.col("cell") == end, F.col("last") >= F.col("end")).otherwise(F.col("first") <= F.col("end") + SCOPE)
    close = F.when(F.col("edge") == "end", ends_before).otherwise(starts_behind)
    # a secret needs an identifier or an endpoint beside it, those two need a secret
    fits = F.when(F.col("role") == "secret", F.col("other") != "secret").otherwise(F.col("other") == "secret")
    linked = (
        parts.where(F.col("kind").isin([n for n, _, _ in WEAK]))
        .select("*", F.inline(places))
        .join(cells, ["row", "edge", "cell"])
        .where(close & fits)
        .groupBy(F.col("row").alias("_row"))
        .agg(F.sort_array(F.collect_set(F.struct("start", "end", "kind"))).alias("linked"))
    )
    return found.join(linked, F.col("row") == F.col("_row"), "left").select(
        F.col("id").alias(id), F.sort_array("strong").alias("strong"), F.coalesce("linked", none).alias("weak")
    )
