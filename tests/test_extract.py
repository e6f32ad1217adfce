"""Page extraction on made-up pages rendered in the results site's layout.

Every page, name and id below is made up for the test.  Each case renders the page from known
field values, stores it as a fetch, runs the extraction queries and compares the fields.
"""

from __future__ import annotations

import datetime as dt

import pytest

from paddock.operators import extract

NB = "&nbsp;/&nbsp;"


def runner_row(rank, frame, horse, owner_link=True):
    owner = '<a href="/owner/000777/">owner777</a>' if owner_link else "owner-without-link"
    cells = [
        rank, frame, horse, f'<a href="/horse/20150000{horse:02d}/" title="h">h{horse}</a>', "牡3", "55",
        '<a href="/jockey/00123/">j</a>', "1:12.5", "1/2", "**", "3-3", "35.2", "4.6", "1", "480(+4)", "", "", "",
        '<a href="/trainer/01001/">t</a>', owner, "",
    ]
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def pay_row(label, *amounts):
    return f'<tr><th class="{label}">{label}</th><td>1</td><td class="txt_r">{"<br>".join(amounts)}</td><td class="txt_r">1</td></tr>'


def render(rows, pay1, pay2, title="3歳未勝利", end=True):
    head = "".join(f"<th>h{i}</th>" for i in range(21))
    page = (
        '<!DOCTYPE html>\n<html lang="ja"><head><meta charset="UTF-8"><title>t</title></head><body>'
        '<div id="page"><div class="data_intro">\n'
        f"<dl><dt>\n11 R\n</dt><dd><h1>{title}</h1>\n"
        f"<p>ダ右1200m{NB}天候 : 小雨{NB}ダート : 稍重{NB}発走 : 15:25</p></dd></dl>\n"
        '<p class="smalltxt">2018年3月4日 1回小倉3日目 3歳未勝利</p>\n</div>\n'
        f'<table class="race_table_01 nk_tb_common" summary="result">\n<tr>{head}</tr>\n{"".join(rows)}\n</table>\n'
        f'<table class="pay_table_01">\n{"".join(pay1)}\n</table>\n'
        f'<table class="pay_table_01">\n{"".join(pay2)}\n</table>\n'
        "</div></body>"
    )
    return page + ("</html>" if end else "")


FULL_PAY1 = [pay_row("単勝", "320"), pay_row("複勝", "150", "210", "1,110"), pay_row("枠連", "560"), pay_row("馬連", "1,230")]
PAY2 = [pay_row("ワイド", "400", "3,560", "2,210"), pay_row("馬単", "1,800"), pay_row("三連複", "12,340"), pay_row("三連単", "98,760")]
RUNNERS = [runner_row("1", 4, 6), runner_row("2", 3, 4), runner_row("3", 5, 7, owner_link=False), runner_row("中", 1, 1),
           runner_row("取", 2, 2)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """A page store of made-up fetches: keyed by race id, with the expected outcome in the name."""
    base = dt.datetime(2018, 3, 10, 12, 0)
    fetches = [
        # race, fetch id, minutes after base, charset, html
        ("201810010311", 1, 0, "UTF-8", render(RUNNERS, FULL_PAY1, PAY2)),
        # no bracket-quinella row, a dead-heat win and two place amounts
        ("201810010312", 2, 0, "UTF-8", render(RUNNERS, [pay_row("単勝", "150", "210"), pay_row("複勝", "110", "130"),
                                                          pay_row("馬連", "700")], PAY2)),
        # EUC-JP bytes with no declared charset
        ("201810010313", 3, 0, None, render(RUNNERS, FULL_PAY1, PAY2, title="ＥＵＣ特別")),
        # a full fetch, then a later refetch cut short: the full one stays current
        ("201810010314", 4, 0, "UTF-8", render(RUNNERS, FULL_PAY1, PAY2, title="first copy")),
        ("201810010314", 5, 60, "UTF-8", render(RUNNERS, FULL_PAY1, PAY2, title="cut copy")[:900]),
        # a later usable refetch replaces the first
        ("201810010315", 6, 0, "UTF-8", render(RUNNERS, FULL_PAY1, PAY2, title="old")),
        ("201810010315", 7, 60, "UTF-8", render(RUNNERS, FULL_PAY1, PAY2, title="new caf&eacute; &amp; bar")),
        # a whole page with one payout table only
        ("201810010316", 8, 0, "UTF-8", render(RUNNERS, FULL_PAY1, []).replace('<table class="pay_table_01">\n\n</table>\n', "")),
    ]
    rows = []
    for race, fid, minutes, charset, html in fetches:
        body = html.encode("euc_jp" if charset is None else "utf-8")
        rows.append((fid, race, 2018, 3, base + dt.timedelta(minutes=minutes), charset, bytearray(body)))
    root = str(tmp_path_factory.mktemp("pages"))
    schema = "fetch_id bigint, race_id string, year int, month int, fetched_at timestamp_ntz, charset string, body binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/result_pages.parquet")
    return root


def by_race(df):
    return {r.race_id: r for r in df.collect()}


def test_character_references(spark):
    cases = {"Caf&eacute; &#8217;A&#x27; &#x3042;": "Caf\u00e9 \u2019A&#x27; \u3042", "a &lt;b&gt; &amp; &nbsp;|&#160;|": "a &lt;b&gt; &amp; \xa0|\xa0|",
             "&unknown; &#0; &#xD800; &#1114112; & ;": "&unknown; &#0; &#xD800; &#1114112; & ;", None: None, "&#128014;": "\U0001f40e"}
    df = spark.createDataFrame([(k,) for k in cases], "html string")
    assert {r.html: r.text for r in df.select("html", extract.without_references(df.html).alias("text")).collect()} == cases
