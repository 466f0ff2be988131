"""Hand-built tables with their worked-out reports (all rows are made up for the test)."""

import csv
import io

from assayqc.plans import code_list, plate

MASTER = """instrument_id,instrument_model,supplier_site_id
101,m2000®,1
102,Alinity m,2
0201,cobas® 6800,1
202,Cobas 8800,3
203,cobas® Liat,2
SN-9,cobas® 4800,2"""

SITE = """supplier_site_id,supplier_site_name
1,Central Lab
2,Lakeside Lab"""

TEST_TYPE = """test_type_id,test_type_psm
1,VL
2,EID
3,EID/VL
4,HPV"""

ERROR_TYPE = """error_type_id,error_type_name,error_type_description,supplier_id
4457,Control,Internal control failed,2000
3110,Clot,Clot detected,2000
3110,Tip,Tip pickup failed,1000
P02T,Volume,Insufficient volume,1000
P02T,Volume bis,Second description,1000
6282.36,Pipette,Catalogue text,1000"""

PLATE = """test_record_id,instrument_id,country_code,test_type_id,error_type_id,error_count,test_date,excluded_tests
PA|01,101,KE,1,4457,1,2023-01-10,0
PA|02,101,KE,1,4457,1,2023-01-10,0
PA|03,101,KE,1,NA,0,2023-01-10,0
PB|1,102,UG,2,3110,1,2023-01-12,0
PC|1,101,KE,4,4457,1,2023-01-20,0
PD|1,101,KE,1,NA,0,2023-01-31,0
PD|2,101,KE,1,4457,1,2023-02-01,0
PE|7|3,101,KE,3,4457,2,2023-02-05,0
PF,999,KE,1,9999,0,2023-03-02,1
PG|1,102,UG,1,NA,1,NA,0
PH|1,101,KE,1,NA,0,2023-05-01,0
PH|2,101,KE,1,4457,1,2023-04-30,0"""

LISTS = """instrument_id,country_code,test_type_id,error_code_list,test_date,excluded_test
201,KE,1,"P02T,3110,P02T",2023-01-15,0
203,UG,1,P02T,2023-01-16,0
202,ZM,2,NA,2023-02-01,0
999,KE,1,P02T,2023-02-02,0
201,KE,4,"6282.36,4457",2023-02-03,0
202,ZM,1,"P02T, 3110,",2023-03-04,0
NA,UG,1,3110,2023-03-05,0
201,KE,1,"X,X,X,X,X,X,X,X,Y,Z",2023-03-06,1"""

FLAGS = "is_patient_test int, is_control_test int, patient_test_error_flag int, control_test_error_flag int"


def _rows(text):
    return [[None if v == "NA" else v for v in row] for row in list(csv.reader(io.StringIO(text)))[1:]]


def _frame(spark, text, ddl, with_pos=True):
    rows = [r + ([i] if with_pos else []) for i, r in enumerate(_rows(text))]
    df = spark.createDataFrame(rows, ddl + (", stored_pos long" if with_pos else ""))
    return df


def _reference(spark):
    master = _frame(spark, MASTER, "instrument_id string, instrument_model string, supplier_site_id string")
    sites = _frame(spark, SITE, "supplier_site_id string, supplier_site_name string")
    tests = _frame(spark, TEST_TYPE, "test_type_id string, test_type_psm string")
    errors = _frame(spark, ERROR_TYPE, "error_type_id string, error_type_name string, error_type_description string, "
                                       "supplier_id string").selectExpr("*", "CAST(supplier_id AS BIGINT) AS s") \
        .drop("supplier_id").withColumnRenamed("s", "supplier_id")
    return master, sites, tests, errors


def _plate(spark):
    rows = [[i + 1] + r[:5] + [float(r[5])] + [r[6], 1, 0, 0, 0, int(r[7])] for i, r in enumerate(_rows(PLATE))]
    return spark.createDataFrame(rows, "log_seq long, test_record_id string, instrument_id string, country_code string, "
                                       "test_type_id string, error_type_id string, error_count double, test_date string, "
                                       f"{FLAGS}, excluded_tests int")


def _lists(spark):
    import datetime as dt
    rows = [[i + 1] + r[:4] + [dt.date.fromisoformat(r[4]), 1, 0, 0, 0, int(r[5])] for i, r in enumerate(_rows(LISTS))]
    return spark.createDataFrame(rows, "log_seq long, instrument_id string, country_code string, test_type_id string, "
                                       f"error_code_list string, test_date date, {FLAGS}, excluded_test int")


def test_plate_error_detail(spark):
    master, sites, tests, errors = _reference(spark)
    got = plate.plate_error_detail(_plate(spark), master, tests, errors, sites).select(
        "instrument_id", "instrument_model", "supplier_site_name", "well_number", "test_type_psm", "error_type_id",
        "error_type_name", "error_count", "test_month_year").collect()
    assert sorted(tuple(r) for r in got) == sorted([
        ("101", "M2000", "Central Lab", "01", "VL", "4457", "Control", 1.0, "01-2023"),
        ("101", "M2000", "Central Lab", "02", "VL", "4457", "Control", 1.0, "01-2023"),
        ("102", "ALINITY M", "Lakeside Lab", "1", "EID", "3110", "Clot", 1.0, "01-2023"),
        ("102", "ALINITY M", "Lakeside Lab", "1", "EID", "3110", "Tip", 1.0, "01-2023"),
        ("101", "M2000", "Central Lab", "2", "VL", "4457", "Control", 1.0, "02-2023"),
        ("101", "M2000", "Central Lab", "3", "EID/VL", "4457", "Control", 2.0, "02-2023"),
        ("999", None, None, None, "VL", "9999", None, 0.0, "03-2023"),
        ("101", "M2000", "Central Lab", "2", "VL", "4457", "Control", 1.0, "04-2023")], key=repr)


def test_plate_error_rates(spark):
    master, sites, _, _ = _reference(spark)
    got = sorted((tuple(r) for r in plate.plate_error_rates(_plate(spark), master, sites).collect()), key=repr)
    assert got == sorted([
        ("01-2023", "3110", "ALINITY M", "Lakeside Lab", "UG", 1, 4, 25.0),
        ("01-2023", "4457", "M2000", "Central Lab", "KE", 2, 4, 50.0),
        ("02-2023", "4457", "M2000", "Central Lab", "KE", 2, 1, 200.0),
        ("04-2023", "4457", "M2000", "Central Lab", "KE", 1, None, None),
        (None, None, "ALINITY M", "Lakeside Lab", "UG", 1, 1, 100.0)], key=repr)


def test_code_list_errors(spark):
    master, sites, _, errors = _reference(spark)
    got = code_list.code_list_errors(_lists(spark), master, errors, sites).select(
        "internal_id", "name", "error_code_list", "error_type_description", "instrument_id", "instrument_model",
        "supplier_site_name", "test_month_year").collect()
    pipette = "Pipetted volume was not sufficient. Sample was not transferred"
    assert sorted(tuple(r) for r in got) == sorted([
        ("INTERNAL-1", "a", "P02T", "Insufficient volume", 201.0, "COBAS 6800", "Central Lab", "Jan 2023"),
        ("INTERNAL-1", "b", "3110", "Tip pickup failed", 201.0, "COBAS 6800", "Central Lab", "Jan 2023"),
        ("INTERNAL-2", "a", None, None, 202.0, "COBAS 8800", None, "Feb 2023"),
        ("INTERNAL-3", "a", "6282.36", pipette, 201.0, "COBAS 6800", "Central Lab", "Feb 2023"),
        ("INTERNAL-3", "b", "4457", None, 201.0, "COBAS 6800", "Central Lab", "Feb 2023"),
        ("INTERNAL-4", "a", "P02T", "Insufficient volume", 202.0, "COBAS 8800", None, "Mar 2023"),
        ("INTERNAL-4", "b", " 3110", None, 202.0, "COBAS 8800", None, "Mar 2023"),
        ("INTERNAL-4", "c", "", None, 202.0, "COBAS 8800", None, "Mar 2023"),
        ("INTERNAL-5", "a", "3110", "Tip pickup failed", None, "COBAS 4800", "Lakeside Lab", "Mar 2023"),
        ("INTERNAL-6", "a", "X", None, 201.0, "COBAS 6800", "Central Lab", "Mar 2023"),
        ("INTERNAL-6", "i", "Y", None, 201.0, "COBAS 6800", "Central Lab", "Mar 2023")], key=repr)
