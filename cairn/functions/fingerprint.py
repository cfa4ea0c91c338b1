"""Row fingerprints: SHA-256 over a fixed text rendering of the row's fields.

A fingerprint is a stable surrogate key. Each field is rendered as text, NULL is
written as ``NULL``, the texts are joined with ``||`` and the UTF-8 bytes are
hashed to lower-case hex. Rendering rules per type:

* integers: decimal digits;
* doubles: the shortest decimal that reads back as the same double, always with
  a fractional digit and never in exponent notation (``2.5``, ``20.0``,
  ``10000000.0``, ``0.0001``, ``NaN``);
* timestamps: ``YYYY-MM-DD hh:mm:ss`` plus ``.`` and the fraction of a second,
  without trailing zeros, when it is not zero;
* strings: as stored.

Nothing is escaped, so NULL and the text ``NULL`` render alike, as do
``("a||b", "c")`` and ``("a", "b||c")``.

Everything is a built-in expression, so the hash runs inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "||"
NULL_TEXT = "NULL"


def _trim_fraction(text: Column) -> Column:
    """Drop trailing zeros of a plain decimal, keeping one fractional digit."""
    t = F.regexp_replace(text, "0+$", "")
    return F.when(t.endswith("."), F.concat(t, F.lit("0"))).otherwise(t)


def _without_exponent(c: Column) -> Column:
    """Render a double whose text has an exponent without it.

    Spark's cast gives Java's shortest representation, which switches to exponent
    notation below 1e-3 and from 1e7 on (``1.0E7``, ``1.234E-5``). Values in those
    ranges are rendered through an exact decimal of the same digits instead (a
    double converts to decimal through that same shortest text). Plain text is
    exact for magnitudes from 1e-21 to 1e38; outside that range, which no
    measured quantity reaches, the exponent form is kept.
    """
    text = c.cast("string")
    magnitude = F.abs(c)
    big = F.coalesce(
        _trim_fraction(c.try_cast("decimal(38,10)").cast("string")),
        F.concat(c.try_cast("decimal(38,0)").cast("string"), F.lit(".0")),
    )
    small = _trim_fraction(c.try_cast("decimal(38,37)").cast("string"))
    return (
        F.when(magnitude >= F.lit(1e7), F.when(magnitude < F.lit(1e38), big).otherwise(text))
        .when(magnitude >= F.lit(1e-21), small)
        .otherwise(text)
    )


def _plain_double_text(c: Column) -> Column:
    """Render a double without exponent notation.

    Few texts have an exponent. Rewriting them inside ``transform`` keeps that code apart from the
    code that renders every row, which would otherwise be too long for the JVM to compile.
    """
    text = c.cast("string")
    return F.when(text.contains("E"), F.transform(F.array(c), _without_exponent)[0]).otherwise(text)


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Render one field as fingerprint text; NULL becomes ``NULL``."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = _plain_double_text(c.cast("double"))
    elif isinstance(dtype, T.StringType):
        text = c
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def fingerprint(fields: Sequence[tuple[Column, T.DataType]]) -> Column:
    """SHA-256 hex of the ``||``-joined texts of ``(column, type)`` pairs, in order."""
    return F.sha2(F.concat_ws(SEPARATOR, *[as_text(c, t) for c, t in fields]), 256)


def fingerprint_of(df: DataFrame, names: Iterable[str]) -> Column:
    """Fingerprint of the named columns of ``df``, using the frame's own types."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return fingerprint([(F.col(n), types[n]) for n in names])
