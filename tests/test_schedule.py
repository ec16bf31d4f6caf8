import datetime as dt

from nightledger.plans.schedule import day_completeness, loadable_days, plan_loads
from nightledger.sources.manifest import file_manifest

D = dt.date
T = dt.datetime


def _arrivals(days):
    out = {}
    for day, feeds, at in days:
        for f in feeds:
            out.setdefault(day, {})[f] = at
    return sorted(out.items())


ALL = ("passport_blacklist", "terminals", "transactions")


def test_days_complete_in_order():
    arr = _arrivals([(D(2021, 3, 1), ALL, T(2021, 3, 2)), (D(2021, 3, 2), ALL, T(2021, 3, 3)),
                     (D(2021, 3, 3), ALL, T(2021, 3, 4))])
    loads = plan_loads(arr, [T(2021, 3, 2, 2, 30)])
    assert [d for d, _ in loads] == [D(2021, 3, 1)]
    loads = plan_loads(arr, [T(2021, 3, 2, 2, 30), T(2021, 3, 5)])
    assert loads == [(D(2021, 3, 1), T(2021, 3, 2, 2, 30)), (D(2021, 3, 2), T(2021, 3, 5)),
                     (D(2021, 3, 3), T(2021, 3, 5))]


def test_partial_day_blocks_later_days():
    arr = _arrivals([(D(2021, 3, 1), ALL, T(2021, 3, 2)), (D(2021, 3, 2), ("transactions",), T(2021, 3, 3)),
                     (D(2021, 3, 3), ALL, T(2021, 3, 4))])
    assert [d for d, _ in plan_loads(arr, [T(2021, 3, 9)])] == [D(2021, 3, 1)]


def test_day_without_files_blocks_nothing():
    arr = _arrivals([(D(2021, 3, 1), ALL, T(2021, 3, 2)), (D(2021, 3, 3), ALL, T(2021, 3, 4))])
    assert [d for d, _ in plan_loads(arr, [T(2021, 3, 9)])] == [D(2021, 3, 1), D(2021, 3, 3)]


def test_leftover_of_loaded_day_blocks_nothing():
    arr = _arrivals([(D(2021, 3, 1), ALL, T(2021, 3, 2)), (D(2021, 3, 2), ALL, T(2021, 3, 3))])
    # the mark is applied first: day 1 already loaded
    assert [d for d, _ in plan_loads(arr, [T(2021, 3, 9)], mark=D(2021, 3, 1))] == [D(2021, 3, 2)]


def test_manifest_and_completeness(spark):
    names = [("transactions_01032021.txt", T(2021, 3, 2)), ("passport_blacklist_01032021.xlsx", T(2021, 3, 2)),
             ("terminals_01032021.xlsx", T(2021, 3, 2)), ("transactions_31022021.txt", T(2021, 3, 2)),
             ("terminals_02032021.csv", T(2021, 3, 3)), ("transactions_02032021.TXT", T(2021, 3, 3)),
             ("transactions-03032021.txt", T(2021, 3, 4)), ("transactions_0303202.txt", T(2021, 3, 4)),
             ("terminals_03032021.xlsx.tmp", T(2021, 3, 4))]
    ff = spark.createDataFrame([(n, 1, a) for n, a in names], "file_name string, size_bytes long, arrived_at timestamp_ntz")
    m = {r.file_name: (r.feed, r.file_date, r.valid) for r in file_manifest(ff).collect()}
    assert m["transactions_01032021.txt"] == ("transactions", D(2021, 3, 1), True)
    assert m["transactions-03032021.txt"] == ("transactions", D(2021, 3, 3), True)
    for bad in ("transactions_31022021.txt", "terminals_02032021.csv", "transactions_02032021.TXT",
                "transactions_0303202.txt", "terminals_03032021.xlsx.tmp"):
        assert m[bad] == (None, None, False)
    comp = {r.file_date: (r.complete, r.missing) for r in day_completeness(file_manifest(ff)).collect()}
    assert comp[D(2021, 3, 1)] == (True, [])
    assert comp[D(2021, 3, 3)] == (False, ["passport_blacklist", "terminals"])
    assert [r.file_date for r in loadable_days(file_manifest(ff)).collect()] == [D(2021, 3, 1)]
