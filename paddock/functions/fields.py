"""Column parsers for scraped race and runner text.

Every function maps ``Column -> Column`` with built-in expressions only, so the
parsing stays inside whole-stage code generation.  Casts use ``try_cast``: text
that does not parse becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens of the results site.
JUMP = "障"          # jump race
SURFACES = "[ダ芝]"  # dirt, turf
DIRECTIONS = "左|右|直線"  # left, right, straight
SCRATCH_CODES = ["取", "除", "失"]  # scratched, excluded, disqualified
DNF = "中"           # did not finish
DEMOTED = "(降)"
REMOUNTED = "(再)"
DNF_RANK = 20
NOT_WEIGHED = "計不"
GELDING, FEMALE, MALE = "セ", "牝", "牡"

# Going codes, first matching token wins; the codes are the source's own order,
# not a severity scale.
GOING_CODES = [("稍重", 4), ("重", 3), ("不良", 2), ("良", 1)]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c) -> Column:
    """Text to int; NULL when the text is not an integer."""
    return _c(c).try_cast("int")


def to_long(c) -> Column:
    return _c(c).try_cast("bigint")


def to_double(c) -> Column:
    return _c(c).try_cast("double")


def parse_round(c) -> Column:
    """'11 R' or '\\n11 R\\n' to 11: strips the characters R, space and newline at both ends."""
    return to_int(F.btrim(_c(c), F.lit("R \n")))


def is_obstacle(c) -> Column:
    """1 when the course text names a jump race, else 0."""
    return F.when(_c(c).isNull(), None).otherwise(_c(c).contains(JUMP).cast("int"))


def ground_type(c) -> Column:
    """The first surface token (ダ dirt or 芝 turf) by position, NULL if none."""
    return F.regexp_substr(_c(c), F.lit(SURFACES))


def course_direction(c) -> Column:
    """The first of 左, 右 or 直線 by position, NULL if none."""
    return F.regexp_substr(_c(c), F.lit(DIRECTIONS))


def distance(c) -> Column:
    """The integer written right before 'm' ('ダ右1200m' gives 1200), NULL if none."""
    return to_int(F.regexp_extract(_c(c), r"(\d+)m", 1))


def parse_weather(c) -> Column:
    """'天候 : 小雨' to '小雨': strips the characters 天, 候, space and ':' at both ends."""
    return F.btrim(_c(c), F.lit("天候 :"))


def _level(c: Column, light: str, heavy: str) -> Column:
    return F.when(c.contains(light), 1).when(c.contains(heavy), 2).otherwise(0)


def weather_rain(weather) -> Column:
    """1 for light rain (小雨), 2 for rain (雨), else 0; NULL weather gives 0."""
    return _level(F.coalesce(_c(weather), F.lit("")), "小雨", "雨")


def weather_snow(weather) -> Column:
    """1 for light snow (小雪), 2 for snow (雪), else 0; NULL weather gives 0."""
    return _level(F.coalesce(_c(weather), F.lit("")), "小雪", "雪")


def going_code(c, codes=GOING_CODES) -> Column:
    """Going code of the first token found in ``codes`` order, NULL when none is found."""
    out = None
    for token, code in codes:
        cond = _c(c).contains(token)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def post_time(date, time) -> Column:
    """'2008年1月5日' and '発走 : 09:55' to 2008-01-05 09:55:00 (timestamp without zone).

    Text after either part is ignored; a missing or impossible date or time gives NULL.
    """
    ymd = r"(\d+)年(\d+)月(\d+)日"
    hm = r"発走 : (\d+):(\d+)"
    return F.try_make_timestamp_ntz(
        to_int(F.regexp_extract(_c(date), ymd, 1)),
        to_int(F.regexp_extract(_c(date), ymd, 2)),
        to_int(F.regexp_extract(_c(date), ymd, 3)),
        to_int(F.regexp_extract(_c(time), hm, 1)),
        to_int(F.regexp_extract(_c(time), hm, 2)),
        F.lit(0).cast("decimal(16,6)"),
    )


def parse_venue(c) -> Column:
    """'1回小倉3日目' to '小倉'; text of another form is returned unchanged."""
    return F.regexp_replace(_c(c), r"^(\d+)回(.*?)(\d+)日目$", "$2")


def parse_money(c) -> Column:
    """'1,230' to 1230 yen; '0' means no payout; other text gives NULL."""
    return to_long(F.regexp_replace(_c(c), ",", ""))


def is_starter(rank) -> Column:
    """False for scratched, excluded and disqualified rows (rank exactly 取, 除 or 失)."""
    return ~_c(rank).isin(*SCRATCH_CODES)


def is_down(rank) -> Column:
    """1 when the rank text carries the demotion mark (降)."""
    return _c(rank).contains(DEMOTED).cast("int")


def finish_rank(rank) -> Column:
    """Numeric finish: marks (降) and (再) removed, 中 (did not finish) is 20, other text NULL."""
    bare = F.replace(F.replace(_c(rank), F.lit(DEMOTED), F.lit("")), F.lit(REMOUNTED), F.lit(""))
    return F.when(bare == DNF, F.lit(DNF_RANK)).otherwise(to_int(bare))


def sex_flags(c) -> tuple[Column, Column, Column]:
    """(is_senba, is_mesu, is_osu): gelding, female and male flags."""
    return (
        _c(c).contains(GELDING).cast("int"),
        _c(c).contains(FEMALE).cast("int"),
        _c(c).contains(MALE).cast("int"),
    )


def age(c) -> Column:
    """Age: the text with the three sex characters removed, as an integer."""
    return to_int(F.translate(_c(c), GELDING + FEMALE + MALE, ""))


def duration_seconds(c) -> Column:
    """'1:12.5' (minutes:seconds) to 72.5; text without a colon is read as seconds."""
    parts = F.split(_c(c), ":")
    return (
        F.when(F.size(parts) == 2, to_double(F.get(parts, 0)) * 60 + to_double(F.get(parts, 1)))
        .when(F.size(parts) == 1, to_double(F.get(parts, 0)))
    )


def mean_position(c) -> Column:
    """Mean of a hyphen-separated list of corner positions: '3-3-2-1' gives 2.25."""
    values = F.transform(F.split(_c(c), "-"), lambda x: to_double(x))
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(values).cast("double"))


def body_weight(c) -> Column:
    """'480(+4)' to 480.0; '計不' (not weighed) and other text give NULL."""
    return to_double(F.regexp_extract(_c(c), r"^(\d+)\(", 1))


def body_weight_change(c) -> Column:
    """'480(+4)' to 4.0, '470(-10)' to -10.0, '447(0)' to 0.0; NULL when not weighed."""
    return to_double(F.regexp_extract(_c(c), r"^\d+\(([-+]?\d+)\)", 1))


def ratio(a, b) -> Column:
    """a / b, NULL when b is NULL or zero."""
    return F.when(_c(b) != 0, F.try_divide(_c(a), _c(b)))


def path_key(url) -> Column:
    """The second-to-last '/' segment of a link: '/horse/2006000022/' gives '2006000022'."""
    return F.try_element_at(F.split(_c(url), "/"), F.lit(-2))


def blend(win, place, w_win: float = 0.5, w_place: float = 0.5, scale: float = 100.0) -> Column:
    """Blended 0-100 score of win and place probabilities."""
    return F.lit(w_win) * (_c(win) * scale) + F.lit(w_place) * (_c(place) * scale)


def classify(p, threshold: float = 0.5) -> Column:
    """1 when p is strictly above the threshold."""
    return (_c(p) > threshold).cast("int")


def win_return(is_win, payout, stake: int = 100) -> Column:
    """Win bet return on ``stake`` yen: the payout when the runner won, minus the stake."""
    return _c(is_win).cast("bigint") * _c(payout) - stake


def place_return(rank, first, second, third, stake: int = 100) -> Column:
    """Place bet return: the place payout for rank 1, 2 or 3, else 0, minus the stake."""
    r = _c(rank)
    paid = F.when(r == 1, _c(first)).when(r == 2, _c(second)).when(r == 3, _c(third)).otherwise(F.lit(0).cast("bigint"))
    return paid - stake
