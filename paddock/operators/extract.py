"""Page-to-table extraction with built-in string functions.

A result page is decoded text.  Its parts are cut out with regular expressions
(``regexp_extract_all``) and turned into arrays of rows and cells, then
exploded; no HTML parser runs in Python, so extraction stays inside the JVM and
scales with the executors.  Cell text is the element content with tags removed
and the HTML entities of the site's pages decoded (``&nbsp;`` stays U+00A0).
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.fields import path_key

NBSP = "\u00a0"
# Named and numeric entities the result and listing pages use, in decoding order (&amp; last).
ENTITIES = [
    ("&nbsp;", NBSP), ("&#160;", NBSP), ("&#xa0;", NBSP), ("&lt;", "<"), ("&#60;", "<"), ("&gt;", ">"), ("&#62;", ">"),
    ("&quot;", '"'), ("&#34;", '"'), ("&apos;", "'"), ("&#39;", "'"), ("&#38;", "&"), ("&amp;", "&"),
]

REFERENCE = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{1,7});"
MARKUP = [ord(c) for c in "\"&'<>"]

PAYOUT_LABELS = {
    "単勝": ["tansyo"],
    "複勝": ["hukusyo_first", "hukusyo_second", "hukusyo_third"],
    "枠連": ["wakuren"],
    "馬連": ["umaren"],
    "ワイド": ["wide_1_2", "wide_1_3", "wide_2_3"],
    "馬単": ["umatan"],
    "三連複": ["renhuku3"],
    "三連単": ["rentan3"],
}

# Result-table cells read as text, by cell index.
RUNNER_TEXT_CELLS = {
    "rank": 0, "frame_number": 1, "horse_number": 2, "sex_and_age": 4, "burden_weight": 5, "goal_time": 7,
    "goal_time_dif": 8, "time_value": 9, "half_way_rank": 10, "last_time": 11, "odds": 12, "popular": 13,
    "horse_weight": 14, "tame_time": 15,
}
# Result-table cells whose link gives an entity id, by cell index.
RUNNER_LINK_CELLS = {"horse_id": 3, "rider_id": 6, "tamer_id": 18, "owner_id": 19}
ENTITY_KINDS = {"horse": 3, "jockey": 6, "trainer": 18, "owner": 19}
MIN_RUNNER_CELLS = 20

RESULT_TABLE = r'(?s)<table[^>]*class="race_table_01 nk_tb_common"[^>]*>(.*?)</table>'
PAY_TABLE = r'(?s)<table[^>]*class="pay_table_01"[^>]*>(.*?)</table>'
INTRO = r'(?s)<div[^>]*class="[^"]*\bdata_intro\b[^"]*"[^>]*>(.*?)</div>'
ROW = r"(?s)<tr[^>]*>(.*?)</tr>"
CELL = r"(?s)<td[^>]*>(.*?)</td>"


def _all(c: Column, pattern: str) -> Column:
    return F.regexp_extract_all(c, F.lit(pattern), 1)


def _first(c: Column, pattern: str) -> Column:
    """Group 1 of the first match, NULL when there is none."""
    return F.get(_all(c, pattern), 0)


def decode_entities(c: Column) -> Column:
    for ent, ch in ENTITIES:
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return c


def without_references(html: Column) -> Column:
    """A page's text with its named and numeric character references replaced by their characters.

    Those of markup characters stay, as they would be taken for tags here; :func:`text_of` decodes them in single cells.
    """
    names = F.create_map(*[F.lit(x) for pair in name2codepoint.items() for x in pair])

    def decoded(text: Column, reference: Column) -> Column:
        body = F.substring(reference, F.lit(2), F.length(reference) - 2)
        code = (F.when(F.lower(F.substring(body, 1, 2)) == "#x", F.conv(F.substring(body, F.lit(3), F.length(body)), 16, 10).try_cast("int"))
                .when(F.substring(body, 1, 1) == "#", F.substring(body, F.lit(2), F.length(body)).try_cast("int"))
                .otherwise(F.try_element_at(names, body)))
        plain = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF) & ~code.isin(MARKUP)
        character = F.when(plain, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
        return F.replace(text, reference, F.coalesce(character, reference))

    return F.aggregate(F.array_distinct(F.regexp_extract_all(html, F.lit(REFERENCE), 0)), html, decoded)


def text_of(c: Column) -> Column:
    """Element content as text: tags removed, entities decoded, white space kept."""
    return decode_entities(F.regexp_replace(c, r"<[^>]*>", ""))


def link_id(cell: Column) -> Column:
    """Entity id from the first link in a cell, NULL without a link."""
    href = F.get(_all(cell, r'<a[^>]*href="([^"]*)"'), 0)
    return path_key(href)


def cells_of(row: Column) -> Column:
    return _all(row, CELL)


# ---------------------------------------------------------------- header


def header_fields(html: Column) -> Column:
    """struct of the nine header texts, NULL when the page has no data_intro element."""
    return header_from(_first(html, INTRO))


def header_from(intro: Column) -> Column:
    """The nine header texts from the data_intro element's content."""
    course = text_of(_first(intro, r"(?s)<p(?:\s[^>]*)?>(.*?)</p>"))
    parts = F.split(course, F.lit(f"{NBSP}/{NBSP}"))
    small = text_of(_first(intro, r'(?s)<p[^>]*class="smalltxt"[^>]*>(.*?)</p>'))
    small_parts = F.split(small, F.lit(" "))

    def strip_nl(c: Column) -> Column:
        return F.btrim(c, F.lit("\n"))

    return F.when(
        intro.isNotNull(),
        F.struct(
            strip_nl(text_of(_first(intro, r"(?s)<dt[^>]*>(.*?)</dt>"))).alias("race_round"),
            strip_nl(text_of(_first(intro, r"(?s)<h1[^>]*>(.*?)</h1>"))).alias("race_title"),
            F.get(parts, 0).alias("race_course"),
            F.get(parts, 1).alias("weather"),
            F.get(parts, 2).alias("ground_status"),
            F.get(parts, 3).alias("time"),
            F.get(small_parts, 0).alias("date"),
            F.get(small_parts, 1).alias("where_racecourse"),
        ),
    )


def header_complete(html: Column) -> Column:
    """True when data_intro holds a dt, an h1 and a first p that splits into four pieces."""
    intro = _first(html, INTRO)
    course = text_of(_first(intro, r"(?s)<p(?:\s[^>]*)?>(.*?)</p>"))
    return F.coalesce(
        intro.isNotNull()
        & _first(intro, r"(?s)<dt[^>]*>(.*?)</dt>").isNotNull()
        & _first(intro, r"(?s)<h1[^>]*>(.*?)</h1>").isNotNull()
        & (F.size(F.split(course, F.lit(f"{NBSP}/{NBSP}"))) >= 4),
        F.lit(False),
    )


# ---------------------------------------------------------------- result table


def result_rows(html: Column) -> Column:
    """All tr contents of the result table (header first), NULL without the table."""
    return _all(_first(html, RESULT_TABLE), ROW)


def podium_fields(html: Column) -> Column:
    """struct of field size and the first three rows' frame and horse numbers; NULL when the page
    lacks the result table or three data rows."""
    return podium_from(result_rows(html))


def podium_from(rows: Column) -> Column:
    """Field size and the first three rows' numbers from the result table's row contents."""

    def cell(i: int, j: int) -> Column:
        return text_of(F.get(cells_of(F.get(rows, i)), j))

    return F.when(
        F.coalesce(F.size(rows) - 1 >= 3, F.lit(False)),
        F.struct(
            (F.size(rows) - 1).cast("int").alias("total_horse_number"),
            cell(1, 1).alias("frame_number_first"), cell(1, 2).alias("horse_number_first"),
            cell(2, 1).alias("frame_number_second"), cell(2, 2).alias("horse_number_second"),
            cell(3, 1).alias("frame_number_third"), cell(3, 2).alias("horse_number_third"),
        ),
    )


def runner_cells(html: Column) -> Column:
    """Cell arrays of the data rows (after the header), in page order."""
    return cells_from(result_rows(html))


def cells_from(rows: Column) -> Column:
    """Cell arrays of the data rows from the result table's row contents."""
    return F.transform(F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0))), cells_of)


def runner_rows(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """One row per result row with at least 20 cells: 14 text cells and four linked ids."""
    keep = keep or ["race_id"]
    exploded = pages.select(*keep, F.posexplode(runner_cells(F.col(html))).alias("_pos", "_cells"))
    full = exploded.filter(F.size("_cells") >= MIN_RUNNER_CELLS)
    text = {name: text_of(F.get(F.col("_cells"), i)).alias(name) for name, i in RUNNER_TEXT_CELLS.items()}
    links = {name: link_id(F.get(F.col("_cells"), i)).alias(name) for name, i in RUNNER_LINK_CELLS.items()}
    return full.select(
        *keep, (F.col("_pos") + 1).cast("int").alias("row_no"),
        text["rank"], text["frame_number"], text["horse_number"], links["horse_id"], text["sex_and_age"],
        text["burden_weight"], links["rider_id"], text["goal_time"], text["goal_time_dif"], text["time_value"],
        text["half_way_rank"], text["last_time"], text["odds"], text["popular"], text["horse_weight"],
        text["tame_time"], links["tamer_id"], links["owner_id"],
    )


def result_table_complete(html: Column) -> Column:
    """True when the result table has at least three rows of 20 or more cells."""
    full = F.filter(runner_cells(html), lambda cells: F.size(cells) >= MIN_RUNNER_CELLS)
    return F.coalesce(F.size(full) >= 3, F.lit(False))


# ---------------------------------------------------------------- payouts


def payout_rows(html: Column) -> Column:
    """array<struct<label, amounts>> over the rows of all pay_table_01 tables."""
    return payout_rows_from(_all(html, PAY_TABLE))


def payout_rows_from(tables: Column) -> Column:
    """Labelled amount rows from the contents of the pay_table_01 tables."""
    rows = F.flatten(F.transform(tables, lambda t: _all(t, ROW)))

    def one(row: Column) -> Column:
        amounts = _first(row, r'(?s)<td[^>]*class="txt_r"[^>]*>(.*?)</td>')
        pieces = F.transform(F.split(amounts, r"<br\s*/?>"), lambda p: F.trim(text_of(p)))
        return F.struct(
            F.trim(text_of(_first(row, r"(?s)<th[^>]*>(.*?)</th>"))).alias("label"), pieces.alias("amounts")
        )

    return F.transform(rows, one)


def _label_is(label: str):
    def match(row: Column) -> Column:
        return row["label"] == F.lit(label)

    return match


def payout_fields(html: Column) -> Column:
    """struct of the twelve payout texts matched by row label; '0' for a missing row or piece;
    NULL when the page has fewer than two payout tables."""
    return payouts_from(_all(html, PAY_TABLE))


def payouts_from(tables: Column) -> Column:
    """The twelve payout texts from the contents of the pay_table_01 tables."""
    pays = payout_rows_from(tables)
    fields = []
    for label, cols in PAYOUT_LABELS.items():
        amounts = F.get(F.filter(pays, _label_is(label)), 0)["amounts"]
        for i, name in enumerate(cols):
            fields.append(F.coalesce(F.get(amounts, i), F.lit("0")).alias(name))
    return F.when(F.size(tables) >= 2, F.struct(*fields))


def pay_tables_complete(html: Column) -> Column:
    return F.coalesce(F.size(_all(html, PAY_TABLE)) >= 2, F.lit(False))


# ---------------------------------------------------------------- whole page


def parse_check(html: Column) -> Column:
    """The first failing check of a page, or NULL when it passes all of them."""
    return (
        F.when(~F.coalesce(html.contains("</html>"), F.lit(False)), F.lit("no_end_tag"))
        .when(~header_complete(html), F.lit("header"))
        .when(~result_table_complete(html), F.lit("result_table"))
        .when(~pay_tables_complete(html), F.lit("payouts"))
    )


def parse_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """Each page with its header, podium and payout structs and the cell arrays of its result
    rows, computed once so that race and runner tables can be cut from one pass.

    The page is scanned once per section (intro, result rows, payout tables) in a first
    projection; the fields are read from those sections in a second.  Spark does not fold an
    expensive expression into several uses, so each section's regex runs once per page.
    """
    h = F.col(html)
    others = [c for c in pages.columns if c != html]
    sections = pages.select(
        *others, _first(h, INTRO).alias("_intro"), result_rows(h).alias("_rows"), _all(h, PAY_TABLE).alias("_pays"),
    )
    rows = F.col("_rows")
    return sections.select(
        *others,
        header_from(F.col("_intro")).alias("header"),
        podium_from(rows).alias("podium"),
        payouts_from(F.col("_pays")).alias("payouts"),
        cells_from(rows).alias("cells"),
    )


def page_error(parsed: DataFrame) -> Column:
    """Reason a parsed page cannot give a race row, naming its first missing part."""
    has_runner = F.exists(F.col("cells"), lambda c: F.size(c) >= MIN_RUNNER_CELLS)
    return (
        F.when(F.col("header").isNull(), F.lit("header"))
        .when(F.col("podium").isNull() | ~F.coalesce(has_runner, F.lit(False)), F.lit("result_table"))
        .when(F.col("payouts").isNull(), F.lit("payouts"))
    )
