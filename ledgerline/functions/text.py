"""String and array Column functions for cleaning names, addresses and codes.

Everything here is a Spark built-in expression, so it stays inside whole-stage
code generation; none of it calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def substring_of(c: ColumnOrName, start: int | Column, length: int | Column) -> Column:
    """Substring from a 1-based ``start`` of ``length`` characters.

    Bounds may be literals or per-row columns; a negative literal start counts
    from the end, so ``substring_of(c, -2, 2)`` is the last two characters.
    """
    start_c = start if isinstance(start, Column) else F.lit(start)
    length_c = length if isinstance(length, Column) else F.lit(length)
    return F.substring(_c(c), start_c, length_c)


def last_chars(c: ColumnOrName, n: int | Column) -> Column:
    """The last ``n`` characters (the whole text when shorter)."""
    return F.right(_c(c), n if isinstance(n, Column) else F.lit(n))


def normalize_text(c: ColumnOrName, case: str | None = "upper", trim: bool = True) -> Column:
    """Upper- or lower-case (``case`` = 'upper', 'lower' or None) and optionally trim."""
    out = _c(c)
    if case == "upper":
        out = F.upper(out)
    elif case == "lower":
        out = F.lower(out)
    elif case is not None:
        raise ValueError(f"case must be 'upper', 'lower' or None, not {case!r}")
    return F.trim(out) if trim else out


def concat_key(*cols: ColumnOrName, sep: str = "", skip_nulls: bool = False) -> Column:
    """Composite text key.  By default any NULL part makes the key NULL;
    with ``skip_nulls`` NULL parts are left out (``concat_ws`` semantics)."""
    parts = [_c(c) for c in cols]
    if skip_nulls:
        return F.concat_ws(sep, *parts)
    if not sep:
        return F.concat(*parts)
    joined: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            joined.append(F.lit(sep))
        joined.append(p)
    return F.concat(*joined)


def strip_special(c: ColumnOrName) -> Column:
    """Keep only ASCII letters, digits and spaces; does not trim."""
    return F.regexp_replace(_c(c), r"[^A-Za-z0-9 ]", "")


def has_special(c: ColumnOrName) -> Column:
    """True when the text holds a character other than ASCII letters, digits and space."""
    return _c(c).rlike(r"[^A-Za-z0-9 ]")


def collapse_spaces(c: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space; does not trim."""
    return F.regexp_replace(_c(c), r"\s+", " ")


def strip_leading_zeros(c: ColumnOrName) -> Column:
    """Remove leading '0' characters only; a code of only zeros becomes ''."""
    return F.regexp_replace(_c(c), r"^0+", "")


def extract_pattern(c: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Regex group of the first match; '' when nothing matches, NULL for NULL."""
    return F.regexp_extract(_c(c), pattern, group)


def first_digit_run(c: ColumnOrName) -> Column:
    """The first maximal run of ASCII digits, leading zeros kept ('' if none)."""
    return F.regexp_extract(_c(c), r"([0-9]+)", 1)


def edit_ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Levenshtein distance in characters over the longer length (0 = equal).

    NULL when either side is NULL or both are empty.
    """
    a_, b_ = _c(a), _c(b)
    return F.try_divide(
        F.levenshtein(a_, b_).cast("double"), F.greatest(F.length(a_), F.length(b_)).cast("double")
    )


def map_values_by(c: ColumnOrName, mapping: Mapping[str, str], on_miss: str | None = "keep") -> Column:
    """Dictionary recode through a literal map expression.

    ``on_miss``: 'keep' keeps the input, ``None`` gives NULL, any other text is
    used as a sentinel.
    """
    kv: list[Column] = []
    for k, v in mapping.items():
        kv += [F.lit(k), F.lit(v)]
    hit = F.try_element_at(F.create_map(*kv), _c(c))
    if on_miss == "keep":
        return F.coalesce(hit, _c(c))
    if on_miss is None:
        return hit
    return F.when(_c(c).isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(hit, F.lit(on_miss)))


# Full English names of the 50 states, the District of Columbia and the five
# inhabited territories, upper case, with their postal codes.  The Virgin
# Islands are accepted both with and without the "U.S." prefix.
STATE_CODES: dict[str, str] = {
    "ALABAMA": "AL", "ALASKA": "AK", "ARIZONA": "AZ", "ARKANSAS": "AR", "CALIFORNIA": "CA",
    "COLORADO": "CO", "CONNECTICUT": "CT", "DELAWARE": "DE", "FLORIDA": "FL", "GEORGIA": "GA",
    "HAWAII": "HI", "IDAHO": "ID", "ILLINOIS": "IL", "INDIANA": "IN", "IOWA": "IA",
    "KANSAS": "KS", "KENTUCKY": "KY", "LOUISIANA": "LA", "MAINE": "ME", "MARYLAND": "MD",
    "MASSACHUSETTS": "MA", "MICHIGAN": "MI", "MINNESOTA": "MN", "MISSISSIPPI": "MS", "MISSOURI": "MO",
    "MONTANA": "MT", "NEBRASKA": "NE", "NEVADA": "NV", "NEW HAMPSHIRE": "NH", "NEW JERSEY": "NJ",
    "NEW MEXICO": "NM", "NEW YORK": "NY", "NORTH CAROLINA": "NC", "NORTH DAKOTA": "ND", "OHIO": "OH",
    "OKLAHOMA": "OK", "OREGON": "OR", "PENNSYLVANIA": "PA", "RHODE ISLAND": "RI", "SOUTH CAROLINA": "SC",
    "SOUTH DAKOTA": "SD", "TENNESSEE": "TN", "TEXAS": "TX", "UTAH": "UT", "VERMONT": "VT",
    "VIRGINIA": "VA", "WASHINGTON": "WA", "WEST VIRGINIA": "WV", "WISCONSIN": "WI", "WYOMING": "WY",
    "DISTRICT OF COLUMBIA": "DC", "PUERTO RICO": "PR", "GUAM": "GU", "U.S. VIRGIN ISLANDS": "VI",
    "VIRGIN ISLANDS": "VI", "AMERICAN SAMOA": "AS", "NORTHERN MARIANA ISLANDS": "MP",
}


def state_code(c: ColumnOrName) -> Column:
    """Two-letter postal code from a state name or code; anything else is NULL.

    The text is upper-cased but not trimmed, so ' OH' and 'NEWYORK' are invalid.
    """
    up = F.upper(_c(c))
    codes = sorted(set(STATE_CODES.values()))
    named = map_values_by(up, STATE_CODES, on_miss=None)
    return F.coalesce(named, F.when(up.isin(codes), up))


# Street-address abbreviations, applied in this order: sixteen street terms and
# four diagonal directions replaced anywhere in the text, then four compass
# points replaced only between spaces.
STREET_TERMS: list[tuple[str, str]] = [
    ("street", "st"), ("avenue", "ave"), ("road", "rd"), ("boulevard", "blvd"),
    ("drive", "dr"), ("lane", "ln"), ("route", "rt"), ("highway", "hwy"),
    ("center", "ctr"), ("parkway", "pkwy"), ("plaza", "plz"), ("freeway", "fwy"),
    ("circle", "cir"), ("suite", "ste"), ("court", "ct"), ("expressway", "expy"),
    ("northeast", "ne"), ("southeast", "se"), ("northwest", "nw"), ("southwest", "sw"),
]
COMPASS_TERMS: list[tuple[str, str]] = [
    (" north ", " n "), (" south ", " s "), (" east ", " e "), (" west ", " w "),
]


def abbreviate_address(c: ColumnOrName, whole_words: bool = False) -> Column:
    """Apply the 24 ordered address abbreviations to lower-case text.

    By default the street and diagonal terms are replaced anywhere, so
    'broadway' becomes 'brdway'; ``whole_words`` limits them to whole words.
    """
    out = _c(c)
    for find, repl in STREET_TERMS:
        if whole_words:
            out = F.regexp_replace(out, rf"\b{find}\b", repl)
        else:
            out = F.replace(out, F.lit(find), F.lit(repl))
    for find, repl in COMPASS_TERMS:
        out = F.replace(out, F.lit(find), F.lit(repl))
    return out


def standard_address(line1: ColumnOrName, whole_words: bool = False) -> Column:
    """lower(line1) + ' ', then the address abbreviations; NULL stays NULL."""
    return abbreviate_address(F.concat(F.lower(_c(line1)), F.lit(" ")), whole_words)


KEYWORD_STOP_WORDS = ("INC", "LLC", "THE", "AND")
COMMON_WORD_STOP_WORDS = ("INC", "LLC", "A")


def name_keywords(c: ColumnOrName, stop_words: Iterable[str] = KEYWORD_STOP_WORDS) -> Column:
    """Keyword list of a business name, in order of appearance.

    Upper-case; drop every character other than A-Z, 0-9, space and '/';
    split on spaces and '/'; drop empty tokens and every copy of a stop word.
    """
    stops = F.array(*[F.lit(s) for s in stop_words])
    cleaned = F.regexp_replace(F.upper(_c(c)), r"[^A-Z0-9 /]", "")
    tokens = F.split(cleaned, r"[ /]")
    return F.filter(tokens, lambda t: (t != F.lit("")) & ~F.array_contains(stops, t))


def letter_words(c: ColumnOrName, stop_words: Iterable[str] = COMMON_WORD_STOP_WORDS) -> Column:
    """Upper-case words made of letters only, without empty tokens and stop words."""
    stops = F.array(*[F.lit(s) for s in stop_words])
    tokens = F.split(F.regexp_replace(F.upper(_c(c)), r"[^A-Z]", " "), " ")
    return F.filter(tokens, lambda t: (t != F.lit("")) & ~F.array_contains(stops, t))


def common_words(a: ColumnOrName, b: ColumnOrName, stop_words: Iterable[str] = COMMON_WORD_STOP_WORDS) -> Column:
    """Distinct words two names share, sorted and joined by one space.

    '' when they share none; NULL when either name is NULL.
    """
    shared = F.array_sort(F.array_intersect(letter_words(a, stop_words), letter_words(b, stop_words)))
    return F.when(_c(a).isNull() | _c(b).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(shared, " ")
    )


def normalized_name(c: ColumnOrName) -> Column:
    """Upper-case, characters other than letters, digits and space removed,
    runs of spaces collapsed, trimmed; '' becomes NULL."""
    cleaned = F.trim(F.regexp_replace(F.regexp_replace(F.upper(_c(c)), r"[^A-Z0-9 ]", ""), " +", " "))
    return F.nullif(cleaned, F.lit(""))


def split_pieces(c: ColumnOrName, sep: str) -> Column:
    """Split on a literal separator (regex characters escaped), keeping empty pieces."""
    import re

    return F.split(_c(c), re.escape(sep), -1)


def salted_hash(c: ColumnOrName, salt: str) -> Column:
    """Lower-case hex SHA-256 of the value's text followed by ``salt``."""
    return F.sha2(F.concat(_c(c).cast("string"), F.lit(salt)), 256)



def char_ngrams(c: ColumnOrName, n: int = 3) -> Column:
    """Distinct overlapping character n-grams, spaces included.

    Text shorter than ``n`` gives an empty array; NULL gives NULL.
    """
    s = _c(c)
    grams = F.transform(F.sequence(F.lit(1), F.length(s) - n + 1), lambda i: F.substring(s, i, n))
    return F.when(s.isNull(), F.lit(None)).when(F.length(s) < n, F.array().cast("array<string>")).otherwise(
        F.array_distinct(grams)
    )
