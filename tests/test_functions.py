from datetime import date, timedelta

from pyspark.sql.functions import col, lit

from snapwatch.functions.dates import (
    count_saturdays_between,
    parse_iso_date,
    week_ending,
)
from snapwatch.functions.text import (
    format_field_list,
    parse_field_list,
    string_array,
    parse_volume,
)
from snapwatch.operators.edits import edit_kind
from snapwatch.schema import schema_of
from snapwatch.sources.tables import literal_table


def evaluate_expression(spark, expression, texts) -> list:
    df = literal_table(spark, schema_of("text"), [(text,) for text in texts])
    return [value for (value,) in df.select(expression).collect()]


def test_parse_iso_date_accepts_only_strict_valid_dates(spark):
    invalid = [
        None,
        "",
        "2023-02-29",
        "2023-1-05",
        "2023-01-05\n",
        " 2023-01-05",
        "0000-01-01",
    ]
    invalid += ["2023-01-05T00", "3/7/2021", "\u0662023-01-05"]
    actual = evaluate_expression(
        spark, parse_iso_date("text"), ["2024-02-29", *invalid]
    )
    assert actual == [date(2024, 2, 29), *[None] * len(invalid)]


def test_weeks_run_from_sunday_to_saturday(spark):
    days = [date(2023, 12, 23) + timedelta(i) for i in range(23)]
    date_col = col("text").cast("date")
    texts = [str(d) for d in days]
    saturdays = [d for d in days if d.weekday() == 5]
    assert evaluate_expression(spark, week_ending(date_col), texts[:-1]) == [
        min(s for s in saturdays if s >= d) for d in days[:-1]
    ]
    assert evaluate_expression(
        spark, count_saturdays_between(date_col, lit(days[-1])), texts
    ) == [sum(s >= d for s in saturdays) for d in days]


def test_field_lists_are_trimmed_deduplicated_and_sorted(spark):
    normalized_col = format_field_list(parse_field_list("text"))
    texts = [None, " ; ;", "b;a", " b ;; a; b; B; ", "a b;\tc"]
    assert evaluate_expression(spark, normalized_col, texts) == [
        "",
        "",
        "a; b; ",
        "B; a; b; ",
        "\tc; a b; ",
    ]


def test_parse_volume_accepts_only_plain_decimals(spark):
    texts = [
        "007",
        "1.5",
        "9" * 15,
        "9" * 16,
        "1.",
        "1.234",
        "-1",
        "1e3",
        "4,250",
        "1\n",
        None,
    ]
    actual = evaluate_expression(spark, parse_volume("text").cast("string"), texts)
    assert actual == ["7.00", "1.50", "9" * 15 + ".00", *[None] * 8]


def test_string_array_preserves_special_characters(spark):
    texts = ["it's", "back\\slash", "two\nlines", "100%_", ""]
    assert evaluate_expression(spark, string_array(texts), [""]) == [texts]


def test_edits_are_classified_by_first_matching_rule(spark):
    long_number = "1" * 60
    cases = [
        (None, "", "null_blank"),
        (" ", None, "erased"),
        ("", " ", "filled"),
        ("Acme  Co", "ACMECO ", "spacing_or_case"),
        ("É", "é", "value"),
        ("010.50", "10.5", "number_format"),
        ("-0.0", "0", "number_format"),
        (long_number, long_number + ".0", "number_format"),
        (long_number, long_number[:-1] + "2", "value"),
        ("10", "100", "value"),
        ("-1", "1", "value"),
        ("1.", "1", "value"),
    ]
    edits = literal_table(spark, schema_of("old_value", "new_value", "kind"), cases)
    assert [
        tuple(row) for row in edits.withColumn("kind", edit_kind()).collect()
    ] == cases
