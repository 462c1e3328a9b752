"""Test the data quality checks that suggest corrections. Misspelt names and IDs are synthetic."""

from salesmart.quality.drift import arrival_delays
from salesmart.quality.links import suggest_foreign_key_repairs
from salesmart.quality.places import find_misspellings
from salesmart.schemas import (
    GEOLOCATION,
    ITEMS,
    ORDER_CHANGES,
    PRODUCTS,
    SELLERS,
    SOURCE_SCHEMAS,
)
from tests.support import to_multiset, make_df


def test_find_misspellings_detects_only_single_edit_typos(spark):
    typos = [
        "elmar",
        "belma",
        "belmr",
        "xbelmar",
        "belmars",
        "balmar",
        "eblmar",
        "belmra",
    ]
    non_matches = [
        ("AV", "bolmor", 1),
        ("AV", "lebmar", 1),
        ("AV", "belmir", 11),
        ("BQ", "belma", 1),
    ]
    city_counts = [
        ("AV", "belmar", 100),
        *non_matches,
        *(("AV", typo, 2) for typo in typos),
    ]
    misspellings_df = find_misspellings(
        make_df(spark, "state string, city_key string, row_count long", city_counts)
    )
    assert to_multiset(misspellings_df) == to_multiset(
        ("AV", typo, 2, "belmar", 100) for typo in typos
    )


def test_suggests_only_unambiguous_foreign_key_repairs(spark):
    product_ids = ["aa", "Bb", "bB", "cc", "Cc"]
    rows = {
        PRODUCTS: zip(product_ids),
        ITEMS: [
            {"product_id": raw_id} for raw_id in (" AA", " AA", "BB", "CC", "Cc", "dd")
        ],
        GEOLOCATION: [("01001",)],
        SELLERS: [
            (None, raw_zip) for raw_zip in ("1001", "01001-000", "0100", "01001x")
        ],
    }
    tables = {name: make_df(spark, name, rows.get(name, [])) for name in SOURCE_SCHEMAS}
    assert to_multiset(
        suggest_foreign_key_repairs(tables), "written_value", "known_value", "row_count"
    ) == to_multiset(
        [
            (" AA", "aa", 2),
            ("CC", "cc", 1),
            ("1001", "01001", 1),
            ("01001-000", "01001", 1),
        ]
    )


def test_arrival_delay_is_relative_to_max_preceding_event_time(spark):
    change_log = [
        (1, "2024-01-05"),
        (2, "2024-01-02"),
        (2, "2024-01-02"),
        (3, "2024-01-04 23:00"),
    ]
    delays_df = arrival_delays(
        make_df(spark, ORDER_CHANGES, [*change_log, (4, "2024-01-09")])
    )
    assert to_multiset(delays_df) == to_multiset(
        [(0, 2, 0.5), (1, 1, 0.75), (3, 1, 1.0)]
    )
