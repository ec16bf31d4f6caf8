import random

from pyspark.sql import functions as F

from nightledger.functions import parse_amount, parse_event_time
from nightledger.jobs import monitoring
from nightledger.operators.lookback import slotted, city_counts
from nightledger.tables import load_tables


def test_heavy_cards_are_found_with_close_counts(spark, sf001):
    txns = load_tables(spark, sf001).card_txns
    n = txns.count()
    exact = {r.card_num: r["count"] for r in txns.groupBy("card_num").count().collect()}
    found = {r.card_num: r.approx_rows for r in monitoring.approx_heavy_cards(spark, sf001).collect()}
    assert {card for card, rows in exact.items() if rows >= 0.01 * n} <= set(found)
    assert all(exact[card] >= 0.005 * n and abs(exact[card] - rows) <= 0.001 * n for card, rows in found.items())


def test_small_groups_have_exact_distinct_counts(spark, sf001):
    facts = monitoring.warehouse(spark, sf001).facts
    exact = facts.groupBy("terminal", F.col("trans_date").cast("date").alias("event_date")).agg(F.countDistinct("card_num").alias("n"))
    found = monitoring.approx_distinct_cards_per_terminal_day(spark, sf001)
    wrong = found.join(exact, [found.terminal.eqNullSafe(exact.terminal), found.event_date.eqNullSafe(exact.event_date)])
    assert wrong.where("n < 20 and cards <> n").count() == 0


def test_rows_without_a_card_share_no_cities(spark):
    # Made-up rows: two cities within an hour, once with and once without a card.
    rows = spark.sql("""SELECT * FROM VALUES ('1', 'c', 'A'), ('2', 'c', 'B'), ('3', NULL, 'A'), ('4', NULL, 'B')
                        AS t(trans_id, card_num, city)""").selectExpr("*", "'SUCCESS' AS oper_result",
                                                                      "TIMESTAMP_NTZ'2023-03-01 10:00:00' AS trans_date")
    found = {r.trans_id: r.city_count for r in city_counts(slotted(rows, 3600)).where("is_target").collect()}
    assert found == {"1": 2, "2": 2, "3": 0, "4": 0}


def test_a_trailing_line_break_is_not_part_of_a_value(spark):
    row = spark.sql("SELECT '500\\n' AS amt, '2023-03-01 10:00:00\\n' AS at").select(parse_amount("amt"), parse_event_time("at")).first()
    assert tuple(row) == (None, None)


def test_city_counts_equal_a_plain_reading_without_sliding_frames(spark):
    # Made-up rows of one card, with gaps just at and just beyond the look-back.
    rnd = random.Random(5)
    seconds = [0, 3600, 7201, 7201, 14399, 14400] + [rnd.randrange(40000) for _ in range(150)]
    rows = [(str(i), s, rnd.choice(["A", "B", "C", None]), rnd.choice(["SUCCESS", "SUCCESS", "REJECT"])) for i, s in enumerate(seconds)]
    df = spark.createDataFrame(rows, "trans_id string, s int, city string, oper_result string").selectExpr(
        "*", "'c' AS card_num", "TIMESTAMP_NTZ'2023-03-01 00:00:00' + make_dt_interval(0, 0, 0, s) AS trans_date")
    counted = city_counts(slotted(df, 3600)).where("is_target")
    assert {r.trans_id: r.city_count for r in counted.collect()} == {
        i: len({c for _, t, c, ok in rows if c and ok == "SUCCESS" and s - 3600 <= t <= s}) for i, s, _, _ in rows}
    assert "collect_set" not in counted._jdf.queryExecution().optimizedPlan().toString()
