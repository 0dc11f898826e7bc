"""Landed-line parsing: declared schema, per-field NULLs, headers, quarantine reasons.

The lines are made up for the test.
"""

import datetime as dt

from epipanel.plans import landing
from epipanel.schema import LANDING_SCHEMA
from epipanel.sources.extract import file_audit, header_audit, quarantine_lines

HEADER = "regiao;estado;municipio;coduf;codmun;codRegiaoSaude;nomeRegiaoSaude;data;semanaEpi;" \
         "populacaoTCU2019;casosAcumulado;casosNovos;obitosAcumulado;obitosNovos;Recuperadosnovos;" \
         "emAcompanhamentoNovos;interiormetropolitana"
T = dt.datetime(2021, 7, 7, 3, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame([(f, n, line, T) for f, n, line in rows], LANDING_SCHEMA)


def test_scan_fields(spark):
    rows = [
        ("a.csv", 1, "﻿" + HEADER),
        ("a.csv", 2, "Norte;AM;Manaus ;13;130001;13001;Capital;2021-07-06;27;200000;6000;20;200;4;;;1\r"),
        ("a.csv", 3, "Norte;AM;X;13;130002;;;06/07/2021;27;12.0;1.234;5,5;NA;-3;;;0"),
        ("a.csv", 4, "Norte;AM;Y;13;130003;;;2021-07-06 10:00:00;27;1"),
        ("a.csv", 5, ""),
        ("a.csv", 6, "\r"),
        ("a.csv", 7, "Sul;PR;Z;41;410001;;;2021-02-30;8;1;2;3;4;5;6;7;0;extra"),
    ]
    got = landing.landing_scan(_lines(spark, rows)).orderBy("municipality").collect()
    assert len(got) == 4
    manaus, x, y, z = got
    assert manaus["municipality"] == "Manaus " and manaus["metro_flag"] == "1"
    assert manaus["report_date"] == dt.date(2021, 7, 6) and manaus["cases_total"] == 6000
    assert manaus["recovered"] is None and manaus["health_region_name"] == "Capital"
    assert x["report_date"] is None and x["population"] is None and x["cases_total"] is None
    assert x["cases_new"] is None and x["deaths_total"] is None and x["deaths_new"] == -3
    assert y["report_date"] == dt.date(2021, 7, 6) and y["population"] == 1 and y["cases_total"] is None
    assert z["report_date"] is None and z["metro_flag"] == "0"


def test_quarantine_reasons(spark):
    rows = [
        ("a.csv", 1, HEADER + "\r"),
        ("a.csv", 2, ""),
        ("a.csv", 3, "Norte;AM;X;13"),
        ("a.csv", 4, "Norte;AM;X;13;1;;;2021-07-06;27;12.0;1;1;1;1;;;0"),
        ("a.csv", 5, "Norte;AM;X;13;1;;;2021-7-06;27;1;1;1;1;1;;;0"),
        ("a.csv", 6, "Norte;AM;X ;13;1;;;2021-07-06;27;1;1;1;1;1;;;0\r"),
    ]
    got = {r["line_no"]: r["reason"] for r in quarantine_lines(_lines(spark, rows)).collect()}
    assert got == {2: "empty", 3: "field_count", 4: "bad_integer", 5: "bad_date"}


def test_header_and_file_audit(spark):
    rows = [("a.csv", 1, "﻿" + HEADER + "\r"), ("a.csv", 2, "x\r"), ("b.csv", 1, ""), ("b.csv", 2, "")]
    h = {r["file_name"]: (r["header"], r["fields"]) for r in header_audit(_lines(spark, rows)).collect()}
    assert h["a.csv"] == (HEADER, 17) and h["b.csv"] == ("", 1)
    f = {r["file_name"]: (r["lines"], r["data_rows"], r["bytes"]) for r in file_audit(_lines(spark, rows)).collect()}
    assert f["a.csv"] == (2, 1, len(("﻿" + HEADER + "\r").encode()) + 1 + 3)
    assert f["b.csv"] == (2, 0, 2)


def test_raw_file_audits(spark, tmp_path):
    from epipanel.sources.extract import raw_file_audit, raw_header_audit
    # Made-up extract files, written as raw bytes.
    files = {
        "a.csv": "﻿" + HEADER + "\r\nx;1\r\n\r\ny;2\r\n",
        "b.csv": "region;state\nz;3\n",
    }
    for name, body in files.items():
        (tmp_path / name).write_bytes(body.encode("utf-8"))
    audit = {r["file_path"].rsplit("/", 1)[1]: r for r in raw_file_audit(spark, str(tmp_path / "*.csv")).collect()}
    assert audit["a.csv"]["bytes"] == len(files["a.csv"].encode()) and audit["a.csv"]["lines"] == 4
    assert audit["a.csv"]["data_rows"] == 2 and audit["b.csv"]["data_rows"] == 1
    heads = {r["file_path"].rsplit("/", 1)[1]: (r["header"], r["fields"])
             for r in raw_header_audit(spark, str(tmp_path / "*.csv")).collect()}
    assert heads == {"a.csv": (HEADER, 17), "b.csv": ("region;state", 2)}


def test_checked_lines_split_into_quarantine_and_valid(spark, sf0001):
    from epipanel.plans.landing import landing_quarantine_job, passed_lines
    from epipanel.sources.tables import read_landing_lines
    quarantined = landing_quarantine_job(spark, sf0001, table="checked_test")
    valid = passed_lines(spark, "checked_test")
    data = read_landing_lines(spark, sf0001).where("line_no > 1")
    assert quarantined.count() + valid.count() == data.count()
    assert valid.exceptAll(data.select(*valid.columns)).count() == 0


def test_each_line_is_split_once(spark):
    from epipanel.plans.repair import repair_lines
    from epipanel.sources.extract import parse_landed_lines
    lines = _lines(spark, [("a.csv", 1, HEADER), ("a.csv", 2, "Norte;AM")])

    def splits(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("split(")

    assert splits(parse_landed_lines(lines)) == 1
    assert splits(quarantine_lines(lines)) == 2  # the header's fields are counted too
    assert splits(repair_lines(quarantine_lines(lines))) == 3
