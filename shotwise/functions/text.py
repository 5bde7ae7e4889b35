"""Column expressions for the shop's text fields and time texts.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display words of the running-state column: running and stopped.
WORKING_RUNNING = "가동"
WORKING_STOPPED = "정지"
# Trial-shot marker in tryshot_signal.
TRIAL_MARK = "D"

_TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
_DAY_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})\z"
_HANGUL = r"^[\x{AC00}-\x{D7A3}\x{1100}-\x{11FF}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nfc_equals(c, word: str) -> Column:
    """True when trimmed ``c`` is canonically equivalent to ``word``.

    Spark's ICU-backed ``UNICODE`` collation compares canonically equivalent
    strings as equal, which is what a Unicode-NFC comparison means; the
    Hangul-only guard keeps ignorable code points from matching.
    """
    t = F.trim(_col(c))
    return (F.collate(t, "UNICODE") == F.lit(word)) & t.rlike(_HANGUL)


def working_state(c="working") -> Column:
    """'running' / 'stopped' for the two state words in any Unicode form, else the trimmed text."""
    t = F.trim(_col(c))
    return (F.when(nfc_equals(c, WORKING_RUNNING), F.lit("running"))
            .when(nfc_equals(c, WORKING_STOPPED), F.lit("stopped"))
            .otherwise(t))


def is_stopped(c="working") -> Column:
    """1/0 indicator of the stopped state; a null state counts as not stopped."""
    return F.coalesce(nfc_equals(c, WORKING_STOPPED), F.lit(False))


def is_trial(c="tryshot_signal") -> Column:
    """True when the trimmed, upper-cased trial flag is 'D'; null is false."""
    return F.coalesce(F.upper(F.trim(_col(c))) == F.lit(TRIAL_MARK), F.lit(False))


def strict_timestamp(date_col="date", time_col="time") -> Column:
    """Date text + ' ' + time text read strictly as 'YYYY-MM-DD HH:MM:SS'.

    Two-digit fields, a real calendar day and hour 0-23; anything else,
    including a null part, gives null.  The result is zone-free.
    """
    text = F.concat(_col(date_col), F.lit(" "), _col(time_col))
    ok = text.rlike(_TS_PATTERN)

    def part(i):
        return F.regexp_extract(text, _TS_PATTERN, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(ok, ts)


def strict_date(date_col="date") -> Column:
    """Date text read strictly as 'YYYY-MM-DD' with a real calendar day, else null."""
    text = _col(date_col)
    ok = text.rlike(_DAY_PATTERN)

    def part(i):
        return F.regexp_extract(text, _DAY_PATTERN, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, ts.cast("date"))


def weekday_monday0(c) -> Column:
    """Weekday with Monday 0 through Sunday 6."""
    return F.weekday(_col(c))


def flag_code(c="tryshot_signal") -> Column:
    """'D' for trial shots, 'A' for all others (the cleaning recipe's fill value)."""
    return F.when(is_trial(c), F.lit("D")).otherwise(F.lit("A"))
