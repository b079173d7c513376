"""Parsers that turn raw access-log lines into typed request rows.

Three grammars are supported, because the daily jobs disagree on malformed
lines and their results depend on it:

* **strict** (:func:`parse_log_strict`): anchored at the start of the line,
  every field required, a real calendar time; any suffix allowed.
* **token** (:func:`parse_log_lenient`): any line with six tokens, where a
  token is a quoted text, a bracketed text or a run of non-blanks.
* **whole line** (:func:`access_log_view`): the strict layout matched over
  the entire line, user agent may be empty, nothing parsed.

Each parser evaluates a single regular expression per line: the match is
rewritten by ``regexp_replace`` into the wanted fields joined by a
separator that cannot occur inside any field, then ``split``.  This costs
one regex pass instead of one ``regexp_extract`` per field, and stays in
generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.columns import LOG_TIME_PATTERN, log_time_parts, timestamp_from_part_array, timestamp_from_parts

# Separator for the rewritten fields: a blank, a quote and a closing bracket.
# No single field of any grammar can hold all three (a bare token has no
# blank, a quoted text no quote, a bracketed text no bracket, and the strict
# fields exclude quotes and blanks), and as the three characters differ an
# occurrence cannot straddle a field boundary.
SEP = ' "]'
SEP_REGEX = r' "\]'

# Strict grammar, anchored at the start: ip, time, method, url, protocol,
# status, size, referer, user agent.  Groups: 1 ip, 2-7 time parts,
# 8 method, 9 url, 10 protocol, 11 status, 12 size, 13 referer, 14 agent.
STRICT_PATTERN = (
    r'([0-9.:]+) - - \[' + LOG_TIME_PATTERN + r' [^"]+\] "(\w+) ([^"]+) (HTTP/[0-9.]+)" '
    r'([0-9]+) ([0-9]+) "([^"]+)" "([^"]+)"'
)

# One token of the token grammar: quoted text, bracketed text or non-blanks.
# Atomic groups keep the first alternative that matches, as a left-to-right
# tokenizer does, and stop backtracking from re-splitting a token.
_TOKEN = r'(?>"([^"]*)"|\[([^\]]*)\]|(\S++))'
_SKIP_TOKEN = r'(?>"[^"]*"|\[[^\]]*\]|\S++)'
# Groups: 1-3 token 1, 4-6 token 4, 7-9 token 5, 10 token 6 as written
# (never empty, so it marks a match), 11-13 token 6.
LENIENT_PATTERN = (
    r'\s*+' + _TOKEN + r'(?:\s*+' + _SKIP_TOKEN + r'){2}'
    + r'\s*+' + _TOKEN + r'\s*+' + _TOKEN + r'\s*+(' + _TOKEN + ')'
)

# Whole-line grammar (user agent may be empty and may hold quotes).
# Groups: 1 ip, 2 time, 3 url, 4 status, 5 referer, 6 user agent.
WHOLE_LINE_PATTERN = (
    r'([0-9.:]+) - - \[(\S+) [^"]+\] "\w+ ([^"]+) HTTP/[0-9.]+" ([0-9]+) [0-9]+ "([^"]+)" "(.*?)"'
)


def _rewrite(line: Column, pattern: str, groups: list[str], tail: bool = True, sep: str = SEP, sep_regex: str = SEP_REGEX) -> Column:
    """Rewrite a matching line into its fields joined by ``sep``, a non-matching
    line into empty fields, and split.  Always returns len(groups) elements."""
    suffix = r"(?s:.*)" if tail else r"\z"
    regex = r"^(?:" + pattern + suffix + r"|(?s:.*))"
    template = sep.join(groups)
    return F.split(F.regexp_replace(line, regex, template), sep_regex, len(groups))


def strict_fields(line: Column) -> Column:
    """Array of the 14 strict-grammar fields ('' everywhere when no match).

    None of them can hold a quote, and a single character is split at without
    a regular expression.
    """
    return _rewrite(line, STRICT_PATTERN, [f"${i}" for i in range(1, 15)], sep='"', sep_regex='"')


def _typed_strict(f: Column) -> Column:
    """Typed strict parse from the 14 rewritten fields; ``ok`` tells validity."""
    g = [None] + [f.getItem(i) for i in range(14)]
    ts = timestamp_from_parts(g[2], g[3], g[4], g[5], g[6], g[7])
    status = g[11].try_cast("int")
    ok = (g[1] != "") & ts.isNotNull() & status.isNotNull() & (status <= 32767)
    return F.struct(
        ok.alias("ok"),
        g[1].alias("ip"),
        ts.alias("ts"),
        g[8].alias("method"),
        g[9].alias("url"),
        g[10].alias("protocol"),
        status.try_cast("smallint").alias("status"),
        g[12].try_cast("bigint").alias("bytes"),
        g[13].alias("referer"),
        g[14].alias("user_agent"),
    )


LENIENT_GROUPS = ["$10", "$1$2$3", "$4$5$6", "$7$8$9", "$11$12$13"]


def lenient_fields(line: Column) -> Column:
    """Array of marker, token 1, 4, 5 and 6 ('' everywhere with fewer than six tokens)."""
    return _rewrite(line, LENIENT_PATTERN, LENIENT_GROUPS)


def _typed_lenient(f: Column, time_parts: Column) -> Column:
    ts = timestamp_from_part_array(time_parts)
    return F.struct(
        (f.getItem(0) != "").alias("ok"),
        f.getItem(1).alias("ip"),
        ts.alias("ts"),
        f.getItem(3).alias("request"),
        f.getItem(4).alias("status"),
    )


def whole_line_struct(line: Column) -> Column:
    """Whole-line grammar fields as written, all NULL for a non-matching line."""
    f = _rewrite(line, WHOLE_LINE_PATTERN, [f"${i}" for i in range(1, 7)], tail=False)
    ok = f.getItem(0) != ""
    names = ["ip", "date", "url", "status", "referer", "user_agent"]
    return F.struct(ok.alias("ok"), *[F.when(ok, f.getItem(i)).alias(n) for i, n in enumerate(names)])


STRICT_COLUMNS = ["day", "hour", "ip", "ts", "method", "url", "protocol", "status", "bytes",
                  "referer", "user_agent"]


def _once(lines: DataFrame, fields: Column) -> DataFrame:
    """``day`` and the rewritten field array ``_f``, computed once per line.

    The array comes out of a generator, so later projections and filters
    read it as a column: the optimizer cannot inline the regular
    expression into each use, as it would through a plain projection.
    """
    return lines.select("day", F.explode(F.array(fields)).alias("_f"))


def strict_valid(lines: DataFrame) -> DataFrame:
    """``day, line`` with ``strict_ok``: whether the strict grammar takes the line."""
    fields = lines.select("day", "line", F.explode(F.array(strict_fields(F.col("line")))).alias("_s"))
    return fields.select("day", "line", _typed_strict(F.col("_s"))["ok"].alias("strict_ok"))


def with_grammar_flags(lines: DataFrame) -> DataFrame:
    """``day, line`` plus ``strict_ok``, ``token_ok``, ``token_ts_ok``,
    ``whole_ok`` and ``blank`` for each line, every grammar evaluated once."""
    keep = ["day", "line"]
    s = lines.select(*keep, F.explode(F.array(strict_fields(F.col("line")))).alias("_s"))
    s = s.select(*keep, "_s", F.explode(F.array(lenient_fields(F.col("line")))).alias("_l"))
    s = s.select(*keep, "_s", "_l", F.explode(F.array(log_time_parts(F.col("_l").getItem(2)))).alias("_t"))
    return s.select(
        *keep,
        _typed_strict(F.col("_s"))["ok"].alias("strict_ok"),
        (F.col("_l").getItem(0) != "").alias("token_ok"),
        timestamp_from_part_array(F.col("_t")).isNotNull().alias("token_ts_ok"),
        F.col("line").rlike("^" + WHOLE_LINE_PATTERN + r"\z").alias("whole_ok"),
        is_blank(F.col("line")).alias("blank"))


def with_written_time(lines: DataFrame) -> DataFrame:
    """``day, line`` with ``written``: the time in the line by the token grammar, NULL without a readable one."""
    fields = lines.select("day", "line", F.explode(F.array(lenient_fields(F.col("line")))).alias("_l"))
    fields = fields.select("day", "line", F.explode(F.array(log_time_parts(F.col("_l").getItem(2)))).alias("_t"))
    return fields.select("day", "line", timestamp_from_part_array(F.col("_t")).alias("written"))


def parse_log_strict(lines: DataFrame) -> DataFrame:
    """Strict-valid lines as typed request rows (repeats kept).

    Input ``(day, line)``; output ``day, hour, ip, ts, method, url, protocol,
    status smallint, bytes bigint, referer, user_agent``.
    """
    field = F.col("_f").getItem
    # The time is read once, and only for lines that pass the later filters on other fields.
    read = _once(lines, strict_fields(F.col("line"))).where(field(0) != "")
    read = read.select("day", "_f", F.explode(F.array(timestamp_from_parts(*map(field, range(1, 7))))).alias("ts"))
    status = field(10).try_cast("int")
    return read.where(F.col("ts").isNotNull() & (status <= 32767)).select(
        "day", F.hour("ts").alias("hour"), field(0).alias("ip"), "ts", field(7).alias("method"), field(8).alias("url"),
        field(9).alias("protocol"), status.try_cast("smallint").alias("status"), field(11).try_cast("bigint").alias("bytes"),
        field(12).alias("referer"), field(13).alias("user_agent"))


def parse_log_lenient(lines: DataFrame) -> DataFrame:
    """Token-grammar rows: ``day, hour, ip, ts, request, status`` (status as text).

    Lines with fewer than six tokens give nothing; ``ts`` is NULL when the
    fourth token is not a readable time.
    """
    f = _once(lines, lenient_fields(F.col("line")))
    f = f.select("day", "_f", F.explode(F.array(log_time_parts(F.col("_f").getItem(2)))).alias("_t"))
    p = f.select("day", _typed_lenient(F.col("_f"), F.col("_t")).alias("p"))
    return (p.where(F.col("p.ok"))
            .select("day", F.hour("p.ts").alias("hour"), "p.ip", "p.ts", "p.request", "p.status"))


def successful_requests(lines: DataFrame) -> DataFrame:
    """``day, misfiled, hit, counted``: the successful request of each line under both grammars, in one pass.

    ``hit`` is what the strict grammar reads and ``counted`` what the token
    grammar does, each NULL unless the status is 200.  ``misfiled`` tells that
    a line of six tokens has an unreadable time or one of another day than
    the file's; such lines are kept whatever their status.
    """
    strict, tokens = F.col("_s").getItem, F.col("_l").getItem
    # Where the strict grammar matches and its first bracket closes before the request,
    # the six tokens are its own fields, so only the other lines are matched against both.
    alike = (strict(0) != "") & (F.instr("line", "]") == F.instr("line", '"') - 2)
    read = lines.select("day", "line", F.explode(F.array(strict_fields(F.col("line")))).alias("_s"))
    read = read.select("day", "_s", F.when(alike, None).otherwise(F.col("line")).alias("other"), F.explode(F.array(
        timestamp_from_parts(*map(strict, range(1, 7))))).alias("ts"))
    read = read.select("*", F.explode(F.array(F.when(F.col("other").isNotNull(), lenient_fields(F.col("other"))))).alias("_l")).drop("other")
    read = read.select("*", F.explode(F.array(F.when(F.col("_l").isNotNull(), log_time_parts(tokens(2))))).alias("_t"))

    own = F.col("_l").isNull()
    written = F.when(own, F.col("ts")).otherwise(timestamp_from_part_array(F.col("_t")))
    read = read.select("day", "_s", "ts", "_l", F.explode(F.array(written)).alias("written"))
    request = F.when(own, F.concat_ws(" ", *map(strict, (7, 8, 9)))).otherwise(tokens(3))
    hit = F.struct(F.hour("ts").alias("hour"), strict(0).alias("ip"), "ts", strict(8).alias("url"), strict(12).alias("referer"))
    counted = F.struct(F.when(own, strict(0)).otherwise(tokens(1)).alias("ip"), F.col("written").alias("ts"), request.alias("request"))
    found = read.select(
        "day", (F.when(own, strict(0) != "").otherwise(tokens(0) != "") & ~F.coalesce(F.to_date("written") == F.col("day"), F.lit(False))).alias("misfiled"),
        F.when((strict(0) != "") & F.col("ts").isNotNull() & (strict(10).try_cast("int") == 200), hit).alias("hit"),
        F.when(F.when(own, strict(10)).otherwise(tokens(4)) == "200", counted).alias("counted"))
    return found.where("misfiled or hit is not null or counted is not null")


def access_log_view(lines: DataFrame) -> DataFrame:
    """Six text columns per raw line, NULL where the whole-line grammar fails."""
    p = lines.select("day", whole_line_struct(F.col("line")).alias("p"))
    return p.select("day", "p.ip", "p.date", "p.url", "p.status", "p.referer", "p.user_agent")


def register_access_log(spark, lines: DataFrame, name: str = "access_log") -> None:
    """Expose the raw log to SQL as the six-column text view ``name``.

    Queries then filter by day with parameters, e.g.
    ``spark.sql("select * from access_log where day = :d", args={"d": ...})``.
    """
    access_log_view(lines).createOrReplaceTempView(name)


def is_blank(line: Column) -> Column:
    """Empty or only blanks."""
    return line.rlike(r"^\s*\z")
