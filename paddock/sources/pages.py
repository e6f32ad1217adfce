"""Fetched result pages: decoding, the current-page store and fetch bookkeeping.

Pages arrive as raw bytes with an optional declared charset.  Valid UTF-8 pages
are text already and stay in the JVM.  The others (EUC-JP is outside Spark's
charset list) are decoded by a Python UDF, a few pages at a time; everything
after it is built-in expressions over the decoded text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

END_TAG = "</html>"
UTF8, EUCJP = "UTF-8", "EUC-JP"
_CODECS = {UTF8: "utf-8", EUCJP: "euc_jp"}


def _decode_one(body: bytes | None, charset: str | None) -> tuple[str | None, str | None, bool | None]:
    if body is None:
        return None, None, None
    raw = bytes(body)
    if charset is not None:
        enc = charset.strip().upper()
    else:
        try:
            raw.decode("utf-8")
            enc = UTF8
        except UnicodeDecodeError:
            enc = EUCJP
    codec = _CODECS.get(enc, enc)
    try:
        return enc, raw.decode(codec), True
    except UnicodeDecodeError:
        return enc, raw.decode(codec, errors="replace"), False
    except LookupError:
        return enc, raw.decode("utf-8", errors="replace"), False


DECODED = StructType([
    StructField("encoding", StringType()), StructField("html", StringType()), StructField("clean", BooleanType()),
])


@F.udf(DECODED, useArrow=False)
def _decode(body: bytes | None, charset: str | None) -> tuple[str | None, str | None, bool | None]:
    """Spark hands such a function about a hundred pages at a time; an Arrow batch would hold thousands."""
    return _decode_one(body, charset)


def decode_pages(pages: DataFrame) -> DataFrame:
    """Adds ``encoding``, ``html``, ``n_chars`` and ``clean`` to each fetch row.

    The encoding is the declared charset upper-cased; an undeclared page is UTF-8 when its bytes
    are valid UTF-8, else EUC-JP.  Invalid byte sequences become U+FFFD and ``clean`` is false.
    """
    text = F.col("body").cast("string")
    declared = F.coalesce(F.upper(F.trim("charset")), F.lit(UTF8))
    is_text = F.coalesce((declared == UTF8) & F.is_valid_utf8(text), F.lit(False))
    decoded = pages.withColumn("_text", F.when(is_text, text))
    is_text = F.col("_text").isNotNull()
    decoded = decoded.withColumn("_d", _decode(F.when(~is_text, F.col("body")), F.col("charset")))
    html = F.coalesce("_text", "_d.html")
    return decoded.select(
        *[c for c in pages.columns if c != "body"],
        F.when(is_text, UTF8).otherwise(F.col("_d.encoding")).alias("encoding"),
        F.length(html).alias("n_chars"),
        F.when(is_text, True).otherwise(F.col("_d.clean")).alias("clean"),
        html.alias("html"),
    )


def is_usable(html) -> F.Column:
    """A page is usable when its decoded text holds the closing </html> tag."""
    return F.col(html).contains(END_TAG) if isinstance(html, str) else html.contains(END_TAG)


def current_pages(decoded: DataFrame) -> DataFrame:
    """Per race the usable fetch with the latest fetched_at, ties to the larger fetch_id.

    A map-side-combinable ``max_by`` per race; one race refetched many times is reduced before
    the shuffle.
    """
    return latest_fetches(decoded.filter(is_usable("html")))


def current_fetches(pages: DataFrame) -> DataFrame:
    """Per race the usable fetch with the latest (fetched_at, fetch_id), chosen on the raw bytes.

    The end tag is ASCII in every charset the site uses, so usability needs no decoding, and
    only the chosen fetch of each race is decoded later.
    """
    return latest_fetches(pages.filter(has_end_tag()))


def has_end_tag() -> F.Column:
    """Whether a fetched body is usable; false without a body."""
    return F.coalesce(F.contains(F.col("body"), F.lit(END_TAG.encode("ascii"))), F.lit(False))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Per race the row with the latest (fetched_at, fetch_id)."""
    cols = [c for c in pages.columns if c != "race_id"]
    best = pages.groupBy("race_id").agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("_p"))
    return best.select("race_id", *[F.col(f"_p.{c}").alias(c) for c in cols])


def changed_refetches(pages: DataFrame) -> DataFrame:
    """Races fetched more than once, with the number of distinct page bodies and the fetch span.

    Bodies are compared by a 256-bit digest, so the distinct count shuffles 32 bytes per fetch
    instead of the page.
    """
    per_race = pages.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct(F.sha2(F.col("body"), 256)).alias("n_versions"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return per_race.filter(F.col("n_fetches") >= 2).withColumn("changed", F.col("n_versions") > 1)


def fetch_latency(pages: DataFrame) -> DataFrame:
    """Per race month: fetches, races, first and last arrival, and whole days from the first day
    of the month to the last arrival."""
    month_start = F.make_timestamp_ntz(F.col("year"), F.col("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    per_month = pages.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct("race_id").alias("n_races"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return per_month.withColumn(
        "max_delay_days", F.timestamp_diff("DAY", month_start, F.col("last_fetch")).cast("int")
    )
