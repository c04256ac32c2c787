"""Reading, auditing, typing and preparing received vendor files. The files here are made up for the tests."""

import csv
from collections import defaultdict
from datetime import date

from tests.by_hand import clean
from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_tuples,
    utc,
    write_inputs,
)
from tonewatch.plans import vendor_files


def write_vendor_file_inputs(tmp_path, *csv_texts):
    files = [
        (file_id, "list.csv", utc(2025, 1, 1), text)
        for file_id, text in enumerate(csv_texts, 1)
    ]
    return write_inputs(
        tmp_path / "in", vendor_files=files, translation_cache=[], translator_replies=[]
    )


def test_records_are_accepted_or_quarantined(spark, tables, by_hand, tmp_path):
    accepted_df = vendor_files.read_vendor_files(spark, tables.folder, str(tmp_path))
    assert_same_rows(
        accepted_df,
        [record for file in by_hand.files for record in by_hand.accepted(file)],
    )

    invalid_files = (file for file in by_hand.files if file["status"] != "ok")
    rejected_rows = [
        file | {"record_no": None, "reason": file["status"]} for file in invalid_files
    ]
    rejected_rows += [
        file | {"record_no": record_no, "reason": "wrong_field_count"}
        for file in by_hand.files
        for record_no, fields in enumerate(file["records"], 1)
        if len(fields) != len(file["header"])
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantined_vendors")).drop("text"),
        rejected_rows,
    )


def test_audit_accounts_for_every_record(spark, tables, by_hand):
    def build_expected_audit(file):
        names = [clean(record["vendor_name"]) for record in by_hand.accepted(file)]
        n_records = len(file["records"])
        n_blank = names.count("")
        counts = {
            "n_malformed": n_records - len(names),
            "n_blank": n_blank,
            "n_kept": len(names) - n_blank,
        }
        return file | counts | {"n_records": n_records, "over_limit": n_records > 2500}

    assert_same_rows(
        vendor_files.audit_vendor_files(spark, tables.folder),
        map(build_expected_audit, by_hand.files),
    )


def test_large_files_and_fields_are_not_truncated(spark, tmp_path):
    long_quoted_csv = 'VendorName\n"' + 'a""\r\n' * 100_000 + '"'
    at_limit_csv = "VendorName\n" + '"a"\n' * 2500
    over_limit_csv = "VendorName\n" + "a\r\n" * 50_000
    data_dir = write_vendor_file_inputs(
        tmp_path, at_limit_csv, over_limit_csv, long_quoted_csv
    )
    audit_df = vendor_files.audit_vendor_files(spark, data_dir).select(
        "file_id", "n_kept", "over_limit"
    )
    assert collect_tuples(audit_df) == [
        (1, 2500, False),
        (2, 50_000, True),
        (3, 1, False),
    ]


def test_inferred_types_and_counts(spark, tables, by_hand):
    def is_number(text, allow_decimals):
        integer_part, dot, fraction = text.removeprefix("-").partition(".")
        is_valid_integer = (
            text.isascii()
            and integer_part.isdigit()
            and len(integer_part) <= 18
            and integer_part == str(int(integer_part))
        )
        return is_valid_integer and (not dot or (allow_decimals and fraction.isdigit()))

    def is_date(text):
        try:
            return date.fromisoformat(text).isoformat() == text
        except ValueError:
            return False

    type_checks = {
        "bigint": lambda text: is_number(text, allow_decimals=False),
        "double": lambda text: is_number(text, allow_decimals=True),
        "boolean": lambda text: text.lower() in ("true", "false"),
        "date": is_date,
    }
    columns = defaultdict(list)
    for file in by_hand.files:
        for name in file["header"]:
            columns[name].append(
                [record["values"][name] for record in by_hand.accepted(file)]
            )
    expected = []
    for name, values_per_file in columns.items():
        values = [
            value for file_values in values_per_file for value in file_values if value
        ]
        inferred_type = next(
            (
                dtype
                for dtype, check in type_checks.items()
                if values and all(map(check, values))
            ),
            "string",
        )
        counts = {
            "n_files": len(values_per_file),
            "n_values": len(values),
            "n_empty": sum(map(len, values_per_file)) - len(values),
        }
        expected.append({"column_name": name, "inferred_type": inferred_type} | counts)
    assert_same_rows(
        vendor_files.infer_vendor_file_schema(spark, tables.folder), expected
    )


def test_inferred_table_is_loaded_only_once(spark, tmp_path):
    csv_texts = (
        "VendorName,SID,Spend\nAcme,007,1.5\n",
        "sid,VendorName\n2020-01-31,Bolt\n",
    )
    first_dir = write_vendor_file_inputs(tmp_path / "a", *csv_texts)
    second_dir = write_vendor_file_inputs(tmp_path / "b", "VendorName\nOther\n")
    for data_dir in (first_dir, second_dir):
        vendor_files.infer_vendor_file_schema(
            spark, data_dir, str(tmp_path / "out"), "inferred"
        )
    vendors_df = spark.table("inferred.received_vendors")
    assert vendors_df.columns == [
        "file_id",
        "record_no",
        "VendorName",
        "SID",
        "Spend",
        "sid_2",
    ]
    assert collect_tuples(vendors_df) == [
        (1, 1, "Acme", "007", 1.5, None),
        (2, 1, "Bolt", None, None, date(2020, 1, 31)),
    ]


def test_prepare_vendor_files(spark, tables, by_hand, tmp_path):
    assert_same_rows(
        vendor_files.prepare_vendor_files(spark, tables.folder, str(tmp_path)),
        by_hand.prepared_records,
    )
    n_accepted = sum(1 for file in by_hand.files for _ in by_hand.accepted(file))
    counts_df = spark.read.parquet(str(tmp_path / "reports/row_counts"))
    assert collect_tuples(counts_df) == [(n_accepted, len(by_hand.prepared_records))]


def test_prepared_csv_includes_bom_and_passthrough_columns(spark, tmp_path):
    data_dir = write_vendor_file_inputs(
        tmp_path, 'Note,VendorName\n"a, ""b""",Acme Ltd\n'
    )
    vendor_files.prepare_vendor_files(spark, data_dir, str(tmp_path / "out"))
    text = max(
        (
            path.read_text("utf-8")
            for path in (tmp_path / "out/prepared_vendors").glob("*.csv")
        ),
        key=len,
    )
    header, record = text.splitlines()
    assert header == "\N{BYTE ORDER MARK}" + ",".join(
        [*vendor_files.PREPARED_COLUMNS, "Note"]
    )
    assert record == '1,1,,,Acme Ltd,acme ltd,acme,acme ltd,error,acme,"a, ""b"""'


def test_wide_file_columns_are_typed_and_exported_with_original_headers(
    spark, tmp_path
):
    values = {f"Unit Price {i}.a": i for i in range(599)} | {"VendorName": "Acme"}
    data_dir = write_vendor_file_inputs(
        tmp_path, f"{','.join(values)}\n{','.join(map(str, values.values()))}\n"
    )
    vendor_files.infer_vendor_file_schema(
        spark, data_dir, str(tmp_path / "out"), "wide"
    )
    assert collect_dicts(spark.table("wide.received_vendors")) == [
        {"file_id": 1, "record_no": 1} | values
    ]

    vendor_files.prepare_vendor_files(spark, data_dir, str(tmp_path / "out"))
    files = (tmp_path / "out/prepared_vendors").glob("*.csv")
    [record] = [
        row
        for path in files
        for row in csv.DictReader(path.read_text("utf-8-sig").splitlines())
    ]
    assert record["vendor_name"] == values.pop("VendorName")
    assert {header: int(record[header]) for header in values} == values
