"""Every report with a reference SQL statement, compared with it on the small and the odd tables."""

import importlib

import pytest

from tests.conftest import duck, duck_rows, folder


def test_report_order_sorts_by_keys_missing_last(spark):
    from assayqc.plans import plate, steps
    rows = [tuple(r)[:5] for r in steps.report_order_from_folder(spark, folder("odd")).collect()]
    key = [tuple((v is None, v) for v in r) for r in rows]
    assert key == sorted(key)
    expected = duck_rows(duck(folder("odd")), plate.PLATE_ERROR_RATES_SQL)
    assert sorted(map(repr, rows)) == sorted(repr(r[:5]) for r in expected)
