from datetime import date

import pytest
from pyspark.sql.functions import lit

from forgepulse import Scope
from forgepulse.functions import dates, keys, strings, urls
from tests.support import at, make_contributor_key


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to each input string and collects the results."""
    return lambda column_fn, *texts: list(
        spark.range(1)
        .select(*[column_fn(lit(text).cast("string")) for text in texts])
        .first()
    )


def test_parses_iso_timestamps_to_utc_in_session_timezone_dst_gap(evaluate):
    texts = ["2024-03-10T02:30:00Z", "2024-03-10T04:30:00.250+02:00", "last week", None]
    assert evaluate(dates.utc_time, *texts) == [
        at("2024-03-10 02:30"),
        at("2024-03-10 02:30:00.250"),
        None,
        None,
    ]


def test_leading_day_requires_valid_iso_date_prefix(evaluate):
    texts = [
        "2024-02-29 10:00 +0100",
        "2023-02-29",
        "2024-1-5",
        "2024",
        " 2024-01-05",
        "",
    ]
    assert evaluate(dates.leading_day, *texts) == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
        None,
    ]


def test_iso_format_truncates_to_milliseconds(evaluate):
    formatted = evaluate(
        dates.iso_millis,
        "2024-03-10 02:30:00",
        "2024-05-06 07:08:09.9999",
        "2024-05-06 07:08:09.5",
    )
    assert formatted == [
        "2024-03-10T02:30:00.000Z",
        "2024-05-06T07:08:09.999Z",
        "2024-05-06T07:08:09.500Z",
    ]


def test_whole_days_between_truncates_toward_zero(evaluate):
    def days_since(column):
        return dates.whole_days_between(
            dates.timestamp_literal(at("2024-03-10")), column.cast("timestamp_ntz")
        )

    assert evaluate(
        days_since,
        "2024-03-11",
        "2024-03-10 23:59:59",
        "2024-03-09 01:00",
        "2024-03-08 01:00",
    ) == [
        1,
        0,
        0,
        -1,
    ]


def test_weeks_start_on_monday_and_unknown_periods_raise(evaluate):
    weeks = evaluate(
        lambda text: dates.period_start(text, "week"), "2023-01-01", "2023-01-02"
    )
    assert weeks == [date(2022, 12, 26), date(2023, 1, 2)]
    with pytest.raises(ValueError, match="fortnight"):
        dates.period_start("day", "fortnight")


def test_contributor_key_encodes_only_uint32_ids(evaluate):
    actual = evaluate(
        lambda col: keys.contributor_key(1, col.cast("bigint")),
        "258",
        "4294967295",
        "4294967296",
        "-1",
    )
    assert actual == [
        "01000001-0200-0000-0000-000000000000",
        make_contributor_key(2**32 - 1),
        None,
        None,
    ]


def test_pack_and_unpack_key_round_trip(spark):
    fields = {
        "platform": 2,
        "user": 4_000_000_000,
        "repo": 16_777_215,
        "issue": 7,
        "event": 2**32 - 1,
    }
    packed = keys.pack_key(**{name: lit(value) for name, value in fields.items()})
    assert spark.range(1).select(keys.unpack_key(packed)).first()[0].asDict() == fields


@pytest.mark.parametrize(
    ("url", "address"),
    [
        ("https://hub.example/ann/tool", (1, "ann", "tool")),
        ("http://hub.example/ann/tool.js.git/", (1, "ann", "tool.js")),
        ("https://lab.example/teams/ann/tool.git", (2, "teams/ann", "tool")),
        ("https://lab.example/ann/tool.js", None),
        ("https://hub.example/teams/ann/tool", None),
        ("https://hub.example/ann", None),
        ("https://hub.example/ann/tool//", None),
        ("https://hub.example/ann/tool\n", None),
        ("https://hub.example/änn/tool", None),
        ("https://HUB.example/ann/tool", None),
        ("hub.example/ann/tool", None),
    ],
)
def test_parses_repository_urls(evaluate, url, address):
    assert evaluate(urls.repo_address, url) == [address]


def test_url_extraction_and_encoding_helpers(evaluate):
    assert evaluate(
        urls.organisation, "https://hub.example/acme/", "https://hub.example/a/b"
    ) == ["acme", None]
    assert evaluate(
        urls.trailing_number, "https://x/issues/12", "https://x/issues/", "x"
    ) == [12, None, None]
    assert evaluate(urls.without_scheme, "https://a//b", "a/b") == ["a//b", "a/b"]
    assert evaluate(urls.base64_line, "x" * 99) == ["eHh4" * 33]


def test_case_folding_ignores_non_ascii_characters(evaluate):
    kelvin = "\N{KELVIN SIGN}"
    assert evaluate(strings.ascii_lower, f"KIT{kelvin}Ä") == [f"kit{kelvin}Ä"]
    assert evaluate(strings.ascii_words, f"Ris{kelvin}y, so_SAD", None) == [
        ["ris", "y", "so", "sad"],
        [],
    ]


def test_scope_parses_partial_dates_and_utc_offsets():
    assert Scope(begin="2023", end="2023-10") == Scope(
        begin=at("2023-01-01"), end=at("2023-10-01")
    )
    assert Scope(begin="2023-10-05T01:00:00+02:00").begin == at("2023-10-04 23:00")
    with pytest.raises(ValueError, match="after it ends"):
        Scope(begin="2024", end="2023")
