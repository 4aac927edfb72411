import datetime as dt
import re
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F
from feedloom.functions.contacts import compose_phone, mail_key, phone_key, web_key
from feedloom.functions.dates import (
    epoch_to_timestamp,
    month_end,
    month_index,
    timestamp_literal,
)
from feedloom.functions.numbers import integer_value
from feedloom.functions.paths import (
    Layout,
    is_safe_landing_path,
    parse_file_name_date,
    snapshot_path,
)
from feedloom.functions.text import (
    fold,
    null_if_missing,
    report_label,
    strip_literals,
    undo_double_encoding,
)


@pytest.fixture
def apply(frame):
    """Evaluate a column function on each input (a value or tuple of values) and return the results keyed by input."""

    def evaluate(column_fn, inputs, dtype="string"):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        df = frame(", ".join(f"c{n} {dtype}" for n in range(len(rows[0]))), rows)
        return dict(
            zip(
                inputs,
                df.select(column_fn(*map(F.col, df.columns))).toArrow()[0].to_pylist(),
            )
        )

    return evaluate


def test_null_if_missing_matches_only_exact_tokens(apply):
    expected = {
        "": None,
        "NA": None,
        "#N/A N/A": None,
        None: None,
        "na": "na",
        "NA ": "NA ",
        "s/d": "s/d",
        " ": " ",
    }
    assert apply(null_if_missing, expected) == expected


def test_integers_round_half_away_from_zero_and_fit_32_bits(apply):
    valid_cases = {
        "06": 6,
        " +12.5 ": 13,
        "-12.5": -13,
        "2147483647.4": 2**31 - 1,
        "0" * 60 + "1." + "4" * 60: 1,
    }
    invalid_cases = dict.fromkeys(
        ["2147483647.5", "9" * 50, "1e3", "12.", ".5", "12\n", "\t1", "١", "", None]
    )
    assert (
        apply(integer_value, valid_cases | invalid_cases) == valid_cases | invalid_cases
    )


def test_compose_phone_requires_area_code_and_number(apply):
    expected = {
        ("0221", "400-0001"): "0221-400-0001",
        (None, "1"): None,
        ("011", None): None,
    }
    assert apply(compose_phone, expected) == expected


def test_contact_keys(apply):
    # The phone numbers and addresses are synthetic.
    phones = {"(011) 400-01": "01140001", "011-4000": None}
    emails = {" AÑ@X.example ": "aÑ@x.example", "s/d": None}
    urls = {
        "HTTPS://www.X.example/": "x.example",
        "x.example/a": "x.example/a",
        "s/d": None,
    }
    assert (
        apply(phone_key, phones),
        apply(mail_key, emails),
        apply(web_key, urls),
    ) == (phones, emails, urls)


def test_report_label_strips_apostrophes_and_parentheses_without_escaping(apply):
    expected = {
        ("Museos (Sitio)", None): "Museos Sitio",
        ("Museos", "O'Higgins\\"): "Museos, OHiggins\\",
    }
    assert apply(report_label, expected) == expected


def test_strip_literals_does_not_interpret_regex(apply):
    assert apply(lambda text: strip_literals(text, "./"), ["./cines/a"]) == {
        "./cines/a": "cines/a"
    }


def test_only_double_encoded_text_is_repaired(apply):
    # The first two inputs are intentionally double-encoded.
    double_encoded = {
        text.encode().decode("latin-1"): text for text in ["Córdoba", "ÑANDÚ 🎭"]
    }
    expected = double_encoded | dict.fromkeys(
        ["Córdoba", "Salta", "SÃO", "CÃ³rdoba 🎭", "", None]
    )
    assert apply(undo_double_encoding, expected) == expected


def test_fold_matches_unicode_decomposition(apply):
    def fold_in_python(text):
        letters = "".join(
            c
            for c in unicodedata.normalize("NFD", text)
            if not unicodedata.category(c).startswith("M")
        )
        return re.sub("[^a-z0-9]+", " ", letters.lower()).strip()

    all_chars = map(chr, range(sys.maxunicode + 1))
    test_chars = [
        c for c in all_chars if ord(c) < 0x500 or unicodedata.decomposition(c)
    ]
    expected = {
        text: fold_in_python(text)
        for text in [*(f"a{c}B" for c in test_chars), "  ¡Cine  Ñandú! 🎭", "***"]
    }
    assert apply(fold, expected) == expected


@pytest.mark.parametrize("layout", Layout)
def test_snapshot_paths(apply, layout):
    paths = apply(
        lambda day: snapshot_path(F.lit("p"), F.lit("cines"), day, layout),
        [dt.date(2024, 4, 9)],
        "date",
    )
    assert list(paths.values()) == [f"p/{layout.value}"]


def test_landing_path_rejects_traversal_and_invalid_names(apply):
    expected = dict.fromkeys(
        ["", ".", "..", "a/b", "a\0", "x" * 256], False
    ) | dict.fromkeys(["...", "a b", "ñ"], True)
    assert (
        apply(lambda portal: is_safe_landing_path(portal, F.lit("cines")), expected)
        == expected
    )


def test_parse_file_name_date_requires_exact_pattern_and_valid_date(apply):
    invalid_names = [
        "cines-30-2-2024.csv",
        "museos-1-1-2024.csv",
        "cines-1-1-24.csv",
        "cines-1-1-2024.csv\n",
        "cines",
        "",
    ]
    valid_names = ["cines-9-4-2024.csv", "cines-09-04-2024.csv"]
    expected = dict.fromkeys(invalid_names) | dict.fromkeys(
        valid_names, dt.date(2024, 4, 9)
    )
    assert (
        apply(lambda name: parse_file_name_date(name, F.lit("cines")), expected)
        == expected
    )


def test_epoch_to_timestamp_returns_utc_rounded_to_microseconds(apply):
    seconds = [0.0, -1.5, 1714439000.123, 1714439000.0000007, 1714439000.9999996]
    expected = {
        value: dt.datetime.fromtimestamp(value, dt.UTC).replace(tzinfo=None)
        for value in seconds
    }
    assert apply(epoch_to_timestamp, seconds, "double") == expected


def test_timestamp_literal_converts_timezone_aware_datetime_to_utc(apply):
    run_time = dt.datetime(2024, 5, 1, tzinfo=dt.timezone(dt.timedelta(hours=-3)))
    assert apply(lambda _: timestamp_literal(run_time), [""]) == {
        "": dt.datetime(2024, 5, 1, 3)
    }


def test_month_index_converts_to_month_end(apply):
    expected = {
        dt.date(2023, 12, 1): dt.date(2023, 12, 31),
        dt.date(2024, 2, 5): dt.date(2024, 2, 29),
    }
    assert apply(lambda day: month_end(month_index(day)), expected, "date") == expected
