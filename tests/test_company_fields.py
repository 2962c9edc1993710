"""Tests for website, company size and location normalisation, and for id generation."""

from hypothesis import given, settings
from hypothesis import strategies as st

from sitevec.functions.companies import (
    canonical_website,
    default_location,
    loose_host,
    size_bucket,
    website_id,
)
from sitevec.operators.companies import clean_companies
from sitevec.sources.inputs import read_table
from tests.support import assert_rows_equal, evaluate_column, rows

WEBSITE_CASES = {
    "a.com": "https://www.a.com",
    "www.a.com/": "https://www.a.com",
    "http://www.a.com/x/y": "https://www.a.com",
    "https://a.com/?q=1": "https://www.a.com",
    "blog.a.com": "https://www.blog.a.com",
    "www.www.a.com": "https://www.www.a.com",
    "a.com:8080/p": "https://www.a.com:8080",
    "a.com?q=1": "https://www.a.com?q=1",
    "WWW.a.com": "https://www.WWW.a.com",
    "HTTP://A.com": "https://www.HTTP:",
    "ftp://a.com": "https://www.ftp:",
    " a.com": "https://www. a.com",
    "a\nb/c": "https://www.a\nb",
    "//a.com": "https://www.",
    "": "https://www.",
    None: "https://www.",
}

SIZE_BAND_CASES = {
    "1-10": ["1-10", "-3", "0", "+7", "007", "10", "-" + "9" * 400],
    "11-50": [
        "11-50",
        "11",
        " 45 ",
        "50",
        "４５",
        "٤5",
        "\u00a045\n",
        "\U0001d7d2\U0001d7d3",
    ],
    "51-200": ["51-200", "51", "200"],
    "201-500": ["201-500", "201", "500"],
    "500+": ["500+", "501", "1_000", "9" * 20, "1_" * 50_000 + "1"],
    "NA": [
        None,
        "",
        "NA",
        "45.0",
        "1e3",
        "1,000",
        " 1-10",
        "501-1000",
        "1__0",
        "_1",
        "²",
        "4 5",
    ],
}


def test_canonical_website_preserves_behaviour_that_ids_depend_on(spark):
    assert evaluate_column(spark, canonical_website, WEBSITE_CASES) == list(
        WEBSITE_CASES.values()
    )


def test_loose_host_normalises_url_variants(spark):
    urls = [
        " HTTP://WWW.www.A.com:80/x ",
        "//a.com#top",
        "ftp://a.com?q",
        "Ä.com",
        "/a",
        None,
    ]
    assert evaluate_column(spark, loose_host, urls) == [
        "a.com",
        "a.com",
        "a.com",
        "Ä.com",
        "",
        None,
    ]


def test_size_bands(spark):
    expected = {size: band for band, sizes in SIZE_BAND_CASES.items() for size in sizes}
    assert evaluate_column(spark, size_bucket, expected) == list(expected.values())


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.text("0159٣５_+- \t\x1c\u2003.e", max_size=5), min_size=200, max_size=300
    )
)
def test_size_parsing_matches_python_int(spark, sizes):
    def get_expected_band(size):
        try:
            count = int(size)
        except ValueError:
            return size if size in SIZE_BAND_CASES else "NA"
        return list(SIZE_BAND_CASES)[sum(count > bound for bound in (10, 50, 200, 500))]

    assert evaluate_column(spark, size_bucket, sizes) == [
        get_expected_band(size) for size in sizes
    ]


def test_default_location_fills_only_null_or_empty_values(spark):
    assert evaluate_column(spark, default_location, ["", None, " ", "Oslo"]) == [
        "NA",
        "NA",
        " ",
        "Oslo",
    ]


def test_website_id_hashes_input_without_normalising(spark):
    assert evaluate_column(spark, website_id, ["https://test.com"]) == [
        "396936bd0bf0603d6784b65d03e96dae90566c36b62661f28d4116c516524bcc"
    ]


def test_clean_companies_is_idempotent(spark, awkward):
    cleaned = clean_companies(read_table(spark, awkward.dir, "company_rows"))
    assert_rows_equal(clean_companies(cleaned), rows(cleaned))
