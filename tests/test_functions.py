"""Edge cases of the cleaning, rule and Gold format expressions on small built rows."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from dealerlake.functions import cleaning as C
from dealerlake.functions import formatting as FM
from dealerlake.functions import rules as R


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_parse_date_layouts_sentinels_and_junk(spark):
    values = ["20240315", "2024-03-15", " 20240315 ", "00000000", "99991231", "", "  ", None, "20240230",
              "20241301", "2024031", "abc", "00010101"]
    got = [r[0] for r in one_col(spark, values).select(C.parse_date("v")).collect()]
    assert got == [date(2024, 3, 15), date(2024, 3, 15), date(2024, 3, 15), None, None, None, None, None, None,
                   None, None, None, date(1, 1, 1)]


def test_parse_amount_signs_blanks_and_junk(spark):
    values = ["1234.56-", "-1234.56", "1234.56", "", None, "0", "n/a", "1.234,50", " 12.5 ", "7.125"]
    got = [r[0] for r in one_col(spark, values).select(C.parse_amount("v")).collect()]
    assert got == [Decimal("-1234.56"), Decimal("-1234.56"), Decimal("1234.56"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("0.00"), None, None, Decimal("12.50"), Decimal("7.13")]


def test_strip_zeros_and_digits(spark):
    df = one_col(spark, ["0000012345", "0000000000", " 000123 ", None])
    got = [tuple(r) for r in df.select(C.strip_zeros("v"), C.digits_only("v")).collect()]
    assert got == [("12345", "0000012345"), ("", "0000000000"), ("123", "000123"), (None, None)]
    # Made-up tax IDs for the test.
    tax = one_col(spark, ["12.345.678-K", "12345678-9"]).select(C.digits_only("v")).collect()
    assert [r[0] for r in tax] == ["12345678", "123456789"]


def test_merge_name_parts_skips_nulls(spark):
    # Made-up name parts for the test.
    df = spark.createDataFrame([(" Ana ", "  Pérez"), ("Solo", None), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(C.merge_name_parts("a", "b")).collect()] == ["Ana Pérez", "Solo", ""]


def test_invoice_status_first_match_and_blank_versus_null(spark):
    rows = [("X", "", "C"), ("", "9000000001", "C"), ("", "", "C"), ("", "", "A"), ("", "", "B"),
            ("", "", ""), ("", "", None), ("", "", "E"), (None, None, " C ")]
    df = spark.createDataFrame(rows, "fksto string, sfakn string, rfbsk string")
    got = [r[0] for r in df.select(R.invoice_status("fksto", "sfakn", "rfbsk")).collect()]
    assert got == ["0", "0", "2", "1", "1", "2", "1", "1", "2"]


def test_invoice_type(spark):
    got = [r[0] for r in one_col(spark, ["O", "N", "M", None, "P"]).select(R.invoice_type("v")).collect()]
    assert got == ["0", "0", "1", "1", "1"]


def test_receivable_status_as_of_boundary(spark):
    rows = [("100", date(2025, 1, 1)), ("", date(2025, 6, 30)), ("", date(2025, 7, 1)), (None, None)]
    df = spark.createDataFrame(rows, "augbl string, due date")
    cleared, overdue, status = R.receivable_flags("augbl", "due", date(2025, 7, 1))
    got = [tuple(r) for r in df.select(cleared, overdue, status).collect()]
    assert got == [(True, False, "Liquidado"), (False, True, "Atrasado"), (False, False, "Aberto"),
                   (False, False, "Aberto")]


def test_brand_rules_machine_wins_and_other(spark):
    rows = [("M1", "0005", "0000100005"), ("M1", "0004", "0000100157"), ("R1", "0005", ""),
            ("M9", "0005", None), (None, None, None), ("m1", "0005", "")]
    df = spark.createDataFrame(rows, "division string, material_group string, manufacturer string")
    brand, cat = R.brand_and_category()
    got = [tuple(r) for r in df.select(brand, cat).collect()]
    assert got == [("JD", "MACHINERY"), ("JD", "PARTS"), ("OTHER", "OTHER"), ("JD", "MACHINERY"),
                   ("OTHER", "OTHER"), ("OTHER", "OTHER")]


def test_vehicle_state(spark):
    got = [r[0] for r in one_col(spark, ["M0", "M1", "M5", "M6", None]).select(R.vehicle_state("v")).collect()]
    assert got == ["N", "U", "U", "", ""]


def test_gold_formats(spark):
    df = spark.createDataFrame(
        [(date(2024, 3, 15), Decimal("-1234.5"), True, None), (None, Decimal("0"), False, "x")],
        "d date, a decimal(15,2), b boolean, t string")
    got = [tuple(r) for r in FM.to_gold_text(df).collect()]
    assert got == [("15-03-2024 00:00:00", "-1234.50", "true", ""), ("", "0.00", "false", "x")]


def test_unit_value_half_up_and_zero_quantity(spark):
    df = spark.createDataFrame([(Decimal("62500"), Decimal("5")), (Decimal("10"), Decimal("3")),
                                (Decimal("5"), Decimal("0")), (Decimal("0.05"), Decimal("2"))],
                               "t decimal(15,2), q decimal(13,3)")
    got = [r[0] for r in df.select(FM.unit_value("t", "q").cast("string")).collect()]
    assert got == ["12500.00", "3.33", None, "0.03"]


def test_composite_id_keeps_null_parts(spark):
    # A made-up company tax ID and plant for the test.
    df = spark.createDataFrame([("11111111-1", "1010"), ("a", None)], "x string, y string")
    assert [r[0] for r in df.select(FM.composite_id("x", "y")).collect()] == ["11111111-1_1010", "a_"]


def test_flag_set_null_is_false(spark):
    got = [r[0] for r in one_col(spark, ["X", " X ", "", None, "x"]).select(C.flag_set("v")).collect()]
    assert got == [True, True, False, False, False]
    assert one_col(spark, [" "]).select(C.is_blank("v")).first()[0] is True
    assert one_col(spark, [None]).select(F.coalesce(C.non_blank("v"), F.lit("n"))).first()[0] is False


def test_unit_value_matches_exact_decimal_brute_force(spark):
    import random
    from decimal import ROUND_HALF_UP

    rng = random.Random(7)
    rows = [(Decimal("24.69"), Decimal("2")), (Decimal("-24.69"), Decimal("2")), (Decimal("1.00"), Decimal("0.003"))]
    rows += [(Decimal(rng.randint(-10**12, 10**12)) / 100, Decimal(rng.randint(1, 10**9)) / 1000) for _ in range(2000)]
    df = spark.createDataFrame(rows, "t decimal(15,2), q decimal(13,3)")
    for r in df.select("t", "q", FM.unit_value("t", "q").alias("u")).collect():
        x = r.t / r.q
        expected = abs(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) * (1 if x >= 0 else -1)
        assert r.u == expected, (r.t, r.q, r.u, expected)


def test_dates_are_read_without_format_patterns(spark, capsys):
    one_col(spark, ["20240315"]).select(C.parse_date("v")).explain()
    assert "gettimestamp" not in capsys.readouterr().out


def test_line_breaks_and_sentinels_are_no_dates(spark):
    # Deliberately damaged dates, made up for the test.
    df = one_col(spark, ["20240315\n", "2024-03-15\n", "2024-0315", "9999-12-31", "99991230"])
    assert [r[0] for r in df.select(C.parse_date("v")).collect()] == [None, None, None, None, date(9999, 12, 30)]
