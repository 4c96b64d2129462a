"""Text operators against small goldens, both cleaning profiles."""

import pytest
from pyspark.sql import functions as F

from corpuslabel.functions import text as T

# Input, training-profile result, serving-profile result.
CLEANER_GOLDENS = [
    ("Deep   nets, again!", "Deep nets again", "Deep nets again"),
    ("We bound $x^2$ here.", "We bound here.", "We bound here."),
    ("Café ﬁne", "Cafe fine", "Cafe fine"),
    ("1,000 runs", "_NUMBER_ runs", "_NUMBER_ runs"),
    ("pi is 3.14", "pi is _NUMBER_", "pi is _NUMBER_"),
    ("costs €5", "costs _CUR_5", "costs _CUR_5"),
    ("$5 or $10", "_NUMBER_", "_NUMBER_"),
    ("_NUMBER_", "NUMBER", "NUMBER"),
    ("?!", "", ""),
    (None, None, None),
    ("state-of-the-art", "state of the art", "state-of-the-art"),
    ("COVID-19", "COVID _NUMBER_", "COVID-_NUMBER_"),
    ("a\\b", "a b", "a\\b"),
    ("5)(100", "_NUMBER_ _NUMBER_", "_NUMBER_"),
    ("", "", ""),
    ("\t tabs \n and\r\nbreaks  ", "tabs and breaks", "tabs and breaks"),
]


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r.v for r in df.select("i", fn(F.col("t")).alias("v")).orderBy("i").collect()]


def test_cleaners_match_goldens(spark):
    inputs = [g[0] for g in CLEANER_GOLDENS]
    assert _apply(spark, inputs, T.clean_text_train) == [g[1] for g in CLEANER_GOLDENS]
    assert _apply(spark, inputs, T.clean_text_serve) == [g[2] for g in CLEANER_GOLDENS]


def test_cleaning_is_not_idempotent(spark):
    once = _apply(spark, ["x 5"], T.clean_text_train)
    twice = _apply(spark, once, T.clean_text_train)
    assert once == ["x _NUMBER_"] and twice == ["x NUMBER"]


@pytest.mark.parametrize("fn, cases", [
    (T.drop_inline_math, [("We bound $x^2$ here.", "We bound here."), ("$5 or $10", " 10"),
                          ("a $ b", "a $ b"), ("$$", "$$"), ("x $a\nb$ y", "x y")]),
    (T.drop_punctuation, [("state-of-the-art", "state of the art"), ("?!", "  "),
                          ("_NUMBER_", " NUMBER "), ("a $+<=>€^| b", "a $+<=>€^| b")]),
    (T.drop_punctuation_keep_periods, [("Deep nets, again!", "Deep nets  again "),
                                       ("pi is 3.14.", "pi is 3.14."), ("a。b", "a b")]),
    (lambda c: T.drop_marks(c, ",;:()"), [("a,;b (c)", "a b  c "), ("x.y!", "x.y!")]),
    (T.drop_punctuation_serve, [("5)(100", "5 100"), ("state-of-the-art", "state-of-the-art"),
                                ("a\\b", "a\\b"), ("Deep nets, again!", "Deep nets  again "),
                                ("a_b—c", "a b c")]),
    (T.mask_currency, [("costs €5", "costs _CUR_5"), ("£3 ¥70", "_CUR_3 _CUR_70"), ("$$", "_CUR__CUR_")]),
    (T.mask_numbers, [("1,000 runs", "_NUMBER_ runs"), ("3.14", "_NUMBER_"), ("_CUR_5", "_CUR_5"),
                      ("XR-19", "XR-_NUMBER_"), ("a 1 000 b", "a _NUMBER_ b"), ("x5", "x5")]),
    (T.squeeze_whitespace, [("\t tabs \n and\r\nbreaks  ", "tabs and breaks"), ("   ", ""),
                            ("a 　b", "a b"), ("a​b", "a​b")]),
    (T.join_hyphenated, [("repre- sentation", "representation"),
                         ("state-of-the-art", "state-of-the-art"), ("x- 2d", "x- 2d")]),
    (T.ascii_quotes, [("‘quoted’ “double”", "'quoted' \"double\""), ("`a´", "'a'")]),
    (T.mask_emails, [("contact author12@inst1.example.test", "contact _EMAIL_"),
                     ("mailto:g@uni.example.test", "_EMAIL_"), ("a@b", "a@b")]),
    (T.mask_phones, [("call 555-0142 ext. 7", "call _PHONE_ ext. 7"), ("(555) 014-2042 x12", "_PHONE_")]),
    (T.mask_handles, [("@user12 and", "_USER_ and"), ("author@inst", "author@inst"), ("x.@y", "x.@y")]),
    (T.mask_hashtags, [("#topic7", "_TAG_"), ("#5", "#5"), ("a#b", "a#b"), ("＃tag", "_TAG_")]),
    (T.mask_emoji, [("🙂 🚀", "_EMOJI_ _EMOJI_"), ("☀️", "_EMOJI_️")]),
    (T.drop_copyright, [("Results hold. Copyright (c) 2019 Invented Press.", "results hold. "),
                        ("a © 2019", "a © 2019"), ("x\ny c 2019 z\nnext", "x\ny\nnext")]),
    (T.mask_urls, [("see https://www.example.test/path?x=1 now", "see _URL_ now"),
                   ("bit.ly/abc12", "_URL_"), ("http://192.168.1.1/x", "http://192.168.1.1/x"),
                   ("http://8.8.8.8:80/a", "_URL_")]),
])
def test_operator_goldens(spark, fn, cases):
    assert _apply(spark, [c[0] for c in cases], fn) == [c[1] for c in cases]


def test_unicode_forms(spark):
    values = ["ﬁne ＦＵＬＬ", "é", "a b", None]
    assert _apply(spark, values, lambda c: T.unicode_form(c, "NFKC")) == ["fine FULL", "é", "a b", None]
    assert _apply(spark, values, lambda c: T.unicode_form_python(c, "NFKC")) == [
        "fine FULL", "é", "a b", None]
    assert _apply(spark, ["é"], lambda c: T.unicode_form(c, "NFD")) == ["é"]


def test_accent_profiles(spark):
    values = ["Café näive", "Straße", "कि"]
    assert _apply(spark, values, lambda c: T.fold_accents(c, "default")) == ["Cafe naive", "Straße", "कि"]
    assert _apply(spark, values, lambda c: T.fold_accents(c, "fast")) == ["Cafe naive", "Strae", ""]
    assert _apply(spark, values, lambda c: T.fold_accents(c, "serve")) == ["Cafe naive", "Straße", "क"]


def test_long_tokens_do_not_overflow(spark):
    # Made-up junk: one 40,000-character token, plus hyphen and dot runs.
    junk = ["x" * 40_000, "www." + "a-" * 3_000 + "b.com", "a." * 3_000 + "@b.cc",
            "-".join(["ab"] * 3_000) + ".cc/xy", "x@" + "-".join(["ab"] * 3_000) + ".cc",
            "www." + "ab." * 8_000 + "com", "http://" + "a." * 8_000 + "io/x",
            "http://" + "9" * 40_000]
    for fn in (T.mask_urls, T.mask_emails, T.mask_numbers, T.clean_text_train, T.clean_text_serve):
        out = _apply(spark, junk, fn)
        assert len(out) == len(junk)


# Mathematical italic x, a letter above U+FFFF, and a double-struck five.
WIDE_LETTER, WIDE_DIGIT = "\U0001D465", "\U0001D7DD"


@pytest.mark.parametrize("fn, cases", [
    (T.mask_numbers, [(WIDE_LETTER + "5", WIDE_LETTER + "5"), ("\U0001F600 5", "\U0001F600 _NUMBER_"),
                      ("\U0001F6005", "\U0001F600_NUMBER_"), ("-1.234.567,8 x", "_NUMBER_ x"), (",5", "_NUMBER_"),
                      ("1,00", "_NUMBER_"), ("5th", "5th")]),
    (T.mask_phones, [("call 555-0142 ext. 7", "call _PHONE_ ext. 7"), ("(555) 014-2042 x12", "_PHONE_"),
                     ("+1 555 014 2042.", "_PHONE_."), (WIDE_LETTER + "555-0142", WIDE_LETTER + "555-0142"),
                     ("5550142a", "5550142a")]),
    (T.mask_emails, [("mailto:g@uni.example.test", "_EMAIL_"), ("a.b+c@x-y.example.test,", "_EMAIL_,"),
                     ("a..b@example.test", "a..b@example.test"), ("no@host", "no@host"),
                     (WIDE_LETTER + "\U0001F600", WIDE_LETTER + "\U0001F600")]),
    (T.mask_handles, [("by @some_one!", "by _USER_!"), (WIDE_LETTER + "@me", WIDE_LETTER + "@me"), ("a@b", "a@b")]),
    (T.mask_hashtags, [("see #tag1.", "see _TAG_."), ("#1st", "#1st"), (WIDE_LETTER + "#tag", WIDE_LETTER + "#tag")]),
    (T.join_hyphenated, [("repre- sentation", "representation"), ("ab5- cd", "ab5- cd"), ("ab- 5d", "ab- 5d"),
                         ("ab" + WIDE_DIGIT + "- cd", "ab" + WIDE_DIGIT + "- cd")]),
    (T.mask_urls, [("see https://example.test/a?b=1 now", "see _URL_ now"), ("ftp://8.8.8.8:21/x", "_URL_"),
                   ("http://10.1.2.3", "http://10.1.2.3"), ("http://172.20.1.1", "http://172.20.1.1"),
                   ("http://172.32.1.1", "_URL_"), ("http://192.168.1.1", "http://192.168.1.1"),
                   ("http://169.254.1.1", "http://169.254.1.1"), ("http://9.9.9.0", "http://9.9.9.0"),
                   ("www2.example.test", "_URL_"), ("go.example.test/abc", "_URL_"),
                   ("http://" + "a." * 200 + "test", "_URL_"), (WIDE_LETTER + "http://example.test", WIDE_LETTER + "http://example.test")]),
])
def test_masks_at_their_edges(spark, fn, cases):
    assert _apply(spark, [c[0] for c in cases], fn) == [c[1] for c in cases]


def test_long_host_does_not_exhaust_the_stack(spark):
    text = "http://" + "ab." * 15_000 + "test"
    assert _apply(spark, [text], T.mask_urls) == ["_URL_"]
