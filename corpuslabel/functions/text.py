"""Text cleaning as Spark column expressions.

Every function takes a Column (or column name) and returns a Column, so the
work runs inside the JVM as native regular expressions. NULL input gives NULL
output.

Two cleaning profiles exist and they differ on purpose:

* ``train`` follows Unicode character classes (letters and digits of any
  script count as word characters, every Unicode space is whitespace). It is
  the cleaner used to build training text.
* ``serve`` follows ASCII character classes and keeps periods, hyphens and
  backslashes. It is the cleaner used when scoring and for change detection.

Unicode normalization (NFC/NFD/NFKC/NFKD) is done by the ICU normalizer that
ships with Spark, called on the executors through ``try_reflect``. Spark
evaluates such a call, and the projection that holds it, outside whole-stage
code generation. :func:`unicode_form_python` is the form for join conditions.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslabel.functions.columns import as_column

# ---------------------------------------------------------------------------
# Character classes, written as Java regular expression fragments.
# ---------------------------------------------------------------------------

# Unicode word characters: letters, numbers and underscore. U+10FFFF is no
# character, but where it stands literally in a lookbehind, the engine reads
# whole code points there instead of halves of surrogate pairs.
_WHOLE = "\U0010FFFF"
_WORD_BODY = r"\p{L}\p{N}_" + _WHOLE
WORD_U = f"[{_WORD_BODY}]"
NOT_WORD_U = f"[^{_WORD_BODY}]"
DIGIT_U = r"\p{Nd}"
# Unicode whitespace: tab, LF, VT, FF, CR, U+001C..U+001F, space, U+0085,
# no-break space, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F
# and the ideographic space U+3000.
_SPACE_U_INNER = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
SPACE_U = f"[{_SPACE_U_INNER}]"
NON_SPACE_U = f"[^{_SPACE_U_INNER}]"

# ASCII classes of the serving profile.
WORD_A = r"[A-Za-z0-9_]"
DIGIT_A = r"[0-9]"
SPACE_INLINE_A = r"[\t\n\f\r ]"
SPACE_A = r"[\t\n\x0B\f\r ]"

# End of text, allowing one final newline (as ``$`` without MULTILINE in
# Python-style engines).
END_U = r"(?=\n?\z)"
END_A = r"\z"

# Currency symbols: $ ¢ £ ¤ ¥ ƒ ֏ ؋ ৲ ৳ ૱ ௹ ฿ ៛ ℳ 元 円 圆 圓 ﷼ and the
# currency block U+20A0..U+20C0.
CURRENCY_CLASS = (
    r"[\x{24}\x{A2}-\x{A5}\x{192}\x{58F}\x{60B}\x{9F2}\x{9F3}\x{AF1}\x{BF9}"
    r"\x{E3F}\x{17DB}\x{2133}\x{5143}\x{5186}\x{5706}\x{5713}\x{FDFC}"
    r"\x{20A0}-\x{20C0}]"
)
# The same set behind a cheap test that rejects ASCII other than "$" first.
_CURRENCY_FAST = f"[[^\\x00-\\x23\\x25-\\x{{A1}}]&&{CURRENCY_CLASS}]"

# Emoji and pictographs: U+2600..U+27BF, U+1F300..U+1F64F,
# U+1F680..U+1F6FF, U+1F900..U+1F9FF, U+1FA70..U+1FAFF.
EMOJI_CLASS = (
    r"[\x{2600}-\x{27BF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}"
    r"\x{1F900}-\x{1F9FF}\x{1FA70}-\x{1FAFF}]"
)

# Apostrophe-like characters mapped to ' and curly double quotes mapped to ".
QUOTES_FROM = "ʼ‘’´`“”"
QUOTES_TO = "'''''\"\""

UNICODE_FORMS = ("NFC", "NFD", "NFKC", "NFKD")


def _separated(chars: str, sep: str) -> str:
    """Runs of ``chars`` joined by single ``sep`` characters, written
    without a repeated group so long runs cannot exhaust the regex stack.
    Equivalent to ``chars+(?:sep chars+)*`` wherever the run must be
    followed by a character outside both sets. ``chars`` and ``sep`` are
    class bodies (without brackets)."""
    return f"(?![{chars}{sep}]*[{sep}][{sep}])[{chars}](?:[{chars}{sep}]*[{chars}])?"


def _boundary(word: str) -> str:
    """A word boundary for the given word class, as lookarounds."""
    return f"(?:(?<={word})(?!{word})|(?<!{word})(?={word}))"


def _token(replace_with: str) -> str:
    """Escape a literal replacement for Java's replacement syntax."""
    return replace_with.replace("\\", "\\\\").replace("$", "\\$")


@functools.lru_cache(maxsize=1)
def combining_class() -> str:
    """Regex class of every code point with a non-zero canonical combining
    class, derived from the Unicode database shipped with Python."""
    ranges = []
    start = prev = None
    for cp in range(0x110000):
        if unicodedata.combining(chr(cp)):
            if start is None:
                start = cp
            elif cp != prev + 1:
                ranges.append((start, prev))
                start = cp
            prev = cp
    if start is not None:
        ranges.append((start, prev))
    parts = [
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges
    ]
    # The leading range rejects most characters (all below U+0300) before
    # the long list of ranges is consulted.
    return f"[\\x{{{ranges[0][0]:X}}}-\\x{{10FFFF}}&&[" + "".join(parts) + "]]"


# ---------------------------------------------------------------------------
# Unicode normalization
# ---------------------------------------------------------------------------

_ICU = "com.ibm.icu.text.Normalizer"


def unicode_form(col, form: str = "NFC") -> Column:
    """Unicode normal form NFC, NFD, NFKC or NFKD of a string column.

    Runs on the executors through ICU's normalizer (bundled with Spark)."""
    form = form.upper()
    if form not in UNICODE_FORMS:
        raise ValueError(f"unknown Unicode form {form!r}; expected one of {UNICODE_FORMS}")
    c = as_column(col)
    method = "compose" if form in ("NFC", "NFKC") else "decompose"
    compat = F.lit(form in ("NFKC", "NFKD"))
    # try_reflect gives NULL for a NULL input without repeating the input
    # expression in a NULL guard.
    return F.call_function("try_reflect", F.lit(_ICU), F.lit(method), c, compat)


def unicode_form_python(col, form: str = "NFC") -> Column:
    """Same as :func:`unicode_form`, as an Arrow-batched pandas UDF.

    Deterministic in Spark's sense, so it may appear in join conditions."""
    return _python_normalizer(form.upper())(as_column(col))


@functools.lru_cache(maxsize=None)
def _python_normalizer(form: str):
    if form not in UNICODE_FORMS:
        raise ValueError(f"unknown Unicode form {form!r}")
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def normalize(s: pd.Series) -> pd.Series:
        return s.map(
            lambda v: v if v is None or v.isascii() else unicodedata.normalize(form, v),
            na_action="ignore",
        )

    return normalize


# ---------------------------------------------------------------------------
# Removals
# ---------------------------------------------------------------------------


def drop_inline_math(col, profile: str = "train") -> Column:
    """Replace each ``$...$`` span (non-empty, may cross lines) and the
    whitespace around it by one space."""
    space = SPACE_U if profile == "train" else SPACE_INLINE_A
    first = f"(?=[{space[1:-1]}$])"
    return F.regexp_replace(as_column(col), f"{first}{space}*\\$[^$]+\\${space}*", " ")


def drop_punctuation(col) -> Column:
    """Each Unicode punctuation character (category P) becomes one space."""
    return F.regexp_replace(as_column(col), r"\p{P}", " ")


def drop_punctuation_keep_periods(col) -> Column:
    """As :func:`drop_punctuation` but the full stop stays."""
    return F.regexp_replace(as_column(col), r"[\p{P}&&[^.]]", " ")


def drop_marks(col, marks: str = ",;:()") -> Column:
    """Each run of characters from ``marks`` becomes one space; empty
    ``marks`` means every punctuation character, one space each."""
    if not marks:
        return drop_punctuation(col)
    escaped = "".join(f"\\x{{{ord(ch):X}}}" for ch in marks)
    return F.regexp_replace(as_column(col), f"[{escaped}]+", " ")


def drop_punctuation_serve(col) -> Column:
    """Serving profile: each run of punctuation other than full stop,
    hyphen-minus and backslash becomes one space."""
    return F.regexp_replace(as_column(col), r"[\p{P}&&[^.\-\\]]+", " ")


def fold_accents(col, profile: str = "default") -> Column:
    """Decompose (NFKD) and drop accents.

    ``default`` drops characters with a non-zero canonical combining class,
    ``fast`` drops every non-ASCII character, ``serve`` drops every mark
    (general category M)."""
    decomposed = unicode_form(col, "NFKD")
    if profile == "default":
        pattern = combining_class()
    elif profile == "fast":
        pattern = r"[^\x00-\x7F]"
    elif profile == "serve":
        pattern = r"\p{M}"
    else:
        raise ValueError(f"unknown accent profile {profile!r}")
    return F.regexp_replace(decomposed, pattern, "")


def drop_copyright(col) -> Column:
    """Lower-case, then cut copyright notices to the end of their line."""
    lowered = F.lower(as_column(col))
    first = F.regexp_replace(lowered, f"(?:copyright)?{SPACE_U}+\\(c\\)[^\\n]*", "")
    return F.regexp_replace(first, f"{SPACE_U}+c{SPACE_U}+{DIGIT_U}{{4}}[^\\n]*", "")


# ---------------------------------------------------------------------------
# Replacements
# ---------------------------------------------------------------------------


def mask_currency(col, replace_with: str = "_CUR_") -> Column:
    """Each currency symbol becomes ``replace_with``."""
    return F.regexp_replace(as_column(col), _CURRENCY_FAST, _token(replace_with))


def _not_after(chars: str) -> str:
    """The text's start, or a place behind none of ``chars``."""
    return f"(?<![{chars}])"


def number_pattern(profile: str = "train") -> str:
    """Numbers with an optional sign: thousands in groups, then decimals, then
    plain digits, whichever fits first."""
    wide = profile == "train"
    digit, word = (DIGIT_U, _WORD_BODY) if wide else (DIGIT_A, "A-Za-z0-9_" + _WHOLE)
    # Separator of the groups, and the mark before the decimals that may follow.
    thousands = [f"[1-9]{digit}{{0,2}}(?:{group}{digit}{{3}})+(?:{mark}{digit}*)?"
                 for group, mark in ((",", "[.]"), ("[ .]", ","))]
    forms = "|".join([*thousands, f"{digit}*[,.]{digit}+", f"{digit}+"])
    sign = r"[+\-\x{2013}]"
    end = f"{END_U if wide else END_A}|{_boundary(f'[{word}]')}"
    # What a number can start with, tested first because it rejects most places.
    return f"(?={sign}|[,.]|{digit}){_not_after(word + ',.')}{sign}?(?:{forms})(?:{end})"


def mask_numbers(col, replace_with: str = "_NUMBER_", profile: str = "train") -> Column:
    """Each number becomes ``replace_with``."""
    return F.regexp_replace(as_column(col), number_pattern(profile), _token(replace_with))


def squeeze_whitespace(col, profile: str = "train") -> Column:
    """Each whitespace run becomes one space; the ends are trimmed."""
    space = SPACE_U if profile == "train" else SPACE_A
    return F.trim(F.regexp_replace(as_column(col), f"{space}+", " "))


def join_hyphenated(col) -> Column:
    """Rejoin a word broken by a hyphen and whitespace (``repre- sentation``).

    Only the two characters before the hyphen matter, so long words are not
    read from each of their characters."""
    letter = f"[{_WORD_BODY}&&[^{DIGIT_U}]]"
    before, after = WORD_U + letter, f"{letter}{WORD_U}+"
    return F.regexp_replace(as_column(col), f"({before})-{SPACE_U}+({after})", "$1$2")


def ascii_quotes(col) -> Column:
    """Typographic apostrophes and double quotes become ASCII ones."""
    return F.translate(as_column(col), QUOTES_FROM, QUOTES_TO)


# Label characters of host names: ASCII letters and digits plus U+00A1..U+FFFF.
_HOST_BODY = r"a-z0-9\x{A1}-\x{FFFF}"
_TLD_CHAR = r"[a-z\x{A1}-\x{FFFF}]"


def _web_address(*parts: str) -> str:
    """Parts of an address, in any case, that stands apart from the text around it."""
    apart = _not_after(_WORD_BODY + "/."), f"(?![{_WORD_BODY}?!+&/])"
    return "(?iu)" + "".join(parts).join(apart)


def _octet(numbers) -> str:
    """One of the decimal numbers, longer ones first."""
    return "(?:" + "|".join(str(n) for n in sorted(numbers, reverse=True)) + ")"


def _public_ipv4() -> str:
    """IPv4 addresses outside the loopback, link-local and private networks."""
    # First octets that are wholly or, by their second octet, partly reserved.
    reserved = {10: range(256), 127: range(256), 169: [254], 172: range(16, 32), 192: [168]}
    starts = [_octet(set(range(1, 224)) - set(reserved)) + "[.]" + _octet(range(256))]
    starts += [f"{first}[.]{_octet(set(range(256)) - set(second))}"
               for first, second in reserved.items() if len(second) < 256]
    return f"(?:{'|'.join(starts)})[.]{_octet(range(256))}[.]{_octet(range(1, 255))}"


def url_pattern() -> str:
    """Full web addresses: scheme or ``www``, optional user info, a public
    IPv4 address or a dotted host name, optional port and path."""
    # Labels of any number: one run in which no two separators touch.
    host = _separated(_HOST_BODY, r"\-.") + f"[.]{_TLD_CHAR}{{2,}}"
    return _web_address(
        f"(?:(?:http|https|ftp)://|www{DIGIT_U}{{0,3}}[.])",
        f"(?:{NON_SPACE_U}+@)?",
        f"(?:{_public_ipv4()}|{host})",
        f"(?::{DIGIT_U}{{2,5}})?",
        f"(?:/{NON_SPACE_U}*)?",
    )


#: Characters that end the last part of a short link.
_AFTER_SLUG = _SPACE_U_INNER + ".,?!'\"|+"


def short_url_pattern() -> str:
    """Short links: an optional ``http(s)://``, a host that ends in one to
    three labels of 2-12 letters, a slash and a slug of 2-12 characters."""
    name = _separated(_WORD_BODY, r"\-")
    return _web_address("(?:http://|https://)?", name, "(?:[.][a-z]{2,12}){1,3}", "/", f"[^{_AFTER_SLUG}]{{2,12}}")


def mask_urls(col, replace_with: str = "_URL_") -> Column:
    """Full addresses first, then short links, become ``replace_with``."""
    token = _token(replace_with)
    first = F.regexp_replace(as_column(col), url_pattern(), token)
    return F.regexp_replace(first, short_url_pattern(), token)


def email_pattern() -> str:
    """Optional ``mailto:``, a local part with single inner dots, ``@``, a
    host and one to three labels of two or more letters."""
    local = _WORD_BODY + r"+\-"
    return (
        f"(?iu)(?:mailto:)?{_not_after(_WORD_BODY + '@.)')}"
        f"{_separated(local, chr(92) + '.')}@"
        f"{_separated(_WORD_BODY, chr(92) + '-')}(?:\\.[a-z]{{2,}}){{1,3}}"
        f"(?:{END_U}|{_boundary(WORD_U)})"
    )


def mask_emails(col, replace_with: str = "_EMAIL_") -> Column:
    """E-mail addresses, with any ``mailto:`` prefix, become ``replace_with``."""
    return F.regexp_replace(as_column(col), email_pattern(), _token(replace_with))


def phone_pattern() -> str:
    """North-American phone numbers with optional country code, area code
    and extension."""
    gap, space = "[ .-]?", f"{SPACE_U}?"
    digits = lambda least, most: f"{DIGIT_U}{{{least},{most}}}"
    country = f"[+]?1{gap}"
    area = f"[(]?{digits(3, 3)}[)]?{gap}"
    extension = f"{space}(?:ext[.]|ext|[-#x]){space}{digits(2, 6)}"
    line = digits(3, 3) + gap + digits(4, 4)
    return (f"(?iu){_not_after(_WORD_BODY + ')')}(?:{country})?(?:{area})?{line}(?:{extension})?"
            f"(?:{END_U}|(?={NOT_WORD_U}))")


def mask_phones(col, replace_with: str = "_PHONE_") -> Column:
    """Phone numbers become ``replace_with``."""
    return F.regexp_replace(as_column(col), phone_pattern(), _token(replace_with))


def mask_handles(col, replace_with: str = "_USER_") -> Column:
    """``@word`` becomes ``replace_with`` unless it follows a word
    character, an at-sign or a period."""
    pattern = f"{_not_after(_WORD_BODY + '@.')}@{WORD_U}+"
    return F.regexp_replace(as_column(col), pattern, _token(replace_with))


def mask_hashtags(col, replace_with: str = "_TAG_") -> Column:
    """``#word`` (ASCII or full-width sign, word not starting with a digit)
    becomes ``replace_with`` unless it follows a word character, a sign or
    a period."""
    pattern = (
        _not_after(_WORD_BODY + r"#\x{FF03}.") + f"[#\\x{{FF03}}](?!{DIGIT_U}){WORD_U}+"
    )
    return F.regexp_replace(as_column(col), pattern, _token(replace_with))


def mask_emoji(col, replace_with: str = "_EMOJI_") -> Column:
    """Each emoji or pictograph code point becomes ``replace_with``."""
    return F.regexp_replace(as_column(col), EMOJI_CLASS, _token(replace_with))


# ---------------------------------------------------------------------------
# Composed cleaners
# ---------------------------------------------------------------------------


def clean_text_train(col, keep_periods: bool = True) -> Column:
    """Training-profile cleaner: inline math, NFKC, punctuation (periods
    kept by default), currency, accents, numbers, whitespace. Case is kept."""
    c = drop_inline_math(col, "train")
    c = unicode_form(c, "NFKC")
    c = drop_punctuation_keep_periods(c) if keep_periods else drop_punctuation(c)
    c = mask_currency(c)
    c = fold_accents(c, "default")
    c = mask_numbers(c, profile="train")
    return squeeze_whitespace(c, "train")


def clean_text_serve(col) -> Column:
    """Serving-profile cleaner, also the change-detection key: inline math,
    NFKC, serving punctuation, currency, marks, ASCII numbers, whitespace."""
    c = drop_inline_math(col, "serve")
    c = unicode_form(c, "NFKC")
    c = drop_punctuation_serve(c)
    c = mask_currency(c)
    c = fold_accents(c, "serve")
    c = mask_numbers(c, profile="serve")
    return squeeze_whitespace(c, "serve")


def norm(col) -> Column:
    """Change-detection form of a field: the serving cleaner with NULL read
    as the empty string."""
    return clean_text_serve(F.coalesce(as_column(col), F.lit("")))
