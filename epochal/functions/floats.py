"""Text of a double as the warehouse writes it inside location keys.

The text is the shortest decimal that reads back as the same double. It is written in plain
notation when the decimal exponent lies in [-4, 15), with no trailing '.0' ('37', '55.75',
'0.0001'), and otherwise in exponent form with a signed, at least two-digit exponent ('1e-05',
'1.5e+20').

The digits come from the JVM's own text of the double ('55.75', '1.0E-5'), which is rewritten
with string built-ins only. The JVM text is plain for 1e-3 <= |x| < 1e7, which covers
coordinates, and then needs only its trailing '.0' dropped; other values are re-rendered from
digits and exponent. (Java runtimes before 19 print a digit too many for a few doubles that need
16 or 17 significant digits; such values never occur as coordinates.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_DIGITS = 17


def _render(digits: Column, exp: Column, negative: Column) -> Column:
    m = F.length(digits)
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain_large = F.when(m <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - m))).otherwise(
        F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, F.lit(_MAX_DIGITS + 1)))
    )
    sci = F.concat(
        digits.substr(F.lit(1), F.lit(1)),
        F.when(m > 1, F.concat(F.lit("."), digits.substr(F.lit(2), F.lit(_MAX_DIGITS)))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(exp).cast("string"),
    )
    body = F.when((exp >= -4) & (exp < 15), F.when(exp < 0, plain_small).otherwise(plain_large)).otherwise(sci)
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body)


def with_float_text(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds, for each `out: source` pair, the text of the double column `source` (NULL stays NULL)."""
    temps: list[str] = []
    step = {}
    for out, src in columns.items():
        step[f"_{out}_j"] = F.col(src).cast("string")
        temps.append(f"_{out}_j")
    df = df.withColumns(step)
    step = {}
    for out, src in columns.items():
        j = F.col(f"_{out}_j")
        # JVM exponent form is always d.dddE<k>
        digits = F.concat(F.regexp_extract(j, r"^-?([0-9])\.", 1), F.regexp_extract(j, r"\.([0-9]*)E", 1))
        step[f"_{out}_d"] = F.when(j.contains("E"), F.regexp_replace(digits, "0+$", ""))
        step[f"_{out}_x"] = F.when(j.contains("E"), F.regexp_extract(j, "E(-?[0-9]+)$", 1).cast("int"))
        temps += [f"_{out}_d", f"_{out}_x"]
    df = df.withColumns(step)
    step = {}
    for out, src in columns.items():
        j = F.col(f"_{out}_j")
        plain = F.when(j.endswith(".0"), j.substr(F.lit(1), F.length(j) - 2)).otherwise(j)
        rendered = _render(F.col(f"_{out}_d"), F.col(f"_{out}_x"), j.startswith("-"))
        step[out] = F.when(F.col(src).isNotNull(), F.when(j.contains("E"), rendered).otherwise(plain))
    return df.withColumns(step).drop(*temps)
