import csv
import json
import random
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from reckonry.errors import InvalidInput, MissingOutput, ConcurrentWriteError
from reckonry.model import LONG, ORDERS, TARGETS, TEXT, UPLOAD_SCHEMA, build_schema
from reckonry.operators.merging import upsert
from reckonry.plans import uploads, upserts
from reckonry.plans.ledger import adopt_ledger, begin_ledger_draft
from reckonry.plans.upserts import PARTITION_SETTING, upsert_rows
from reckonry.runtime.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    temporary_folder,
)
from reckonry.runtime.session import map_concurrently, configured
from reckonry.sources.csv_files import read_csv, read_delivered, write_csv
from reckonry.sources.csv_records import read_records
from reckonry.sources.replay import unpack_as_single_delivery
from reckonry.sources.store import Store
from reckonry.sources.uploads import read_uploads
from tests.building import make_raw_rows, make_dataframe, order
from tests.comparing import assert_same_rows, read_output_lines, to_tuples

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=LONG)
HEADER = ",".join(ORDERS.columns)


class TestStore:
    def test_publish_commits_changes_atomically(self, spark, store):
        draft = store.begin()
        draft.replace("a", spark.range(1))
        draft.append("b", spark.range(2))
        with pytest.raises(MissingOutput):
            store.current().read("a")
        draft.publish(note="kept")
        assert [store.current().read(name).count() for name in "ab"] == [1, 2]
        assert store.begin().publish().notes == {"note": "kept"}

    def test_earlier_versions_stay_readable(self, spark, store):
        for row_count in (3, 5):
            draft = store.begin()
            draft.replace("a", spark.range(row_count))
            draft.publish()
        assert (
            store.version(1).read("a").count(),
            store.current().read("a").count(),
        ) == (3, 5)

    def test_store_is_readable_after_move(self, spark, tmp_path):
        store = Store(spark, str(tmp_path / "here"))
        for row_count in (1, 2, 3):
            draft = store.begin()
            draft.replace("a", spark.range(row_count))
            draft.append("b", spark.range(row_count))
            draft.publish()
        (tmp_path / "here").rename(tmp_path / "there")
        assert [
            Store(spark, str(tmp_path / "there")).version(2).read(name).count()
            for name in "ab"
        ] == [2, 3]

    def test_latest_export_has_stable_path_and_earlier_versions_are_retained(
        self, spark, tmp_path
    ):
        store = Store(spark, str(tmp_path))
        for text in ("first", "second"):
            draft = store.begin()
            make_dataframe(spark, KEY_VALUE_SCHEMA, [(text, 0)]).select(
                "key"
            ).write.text(draft.new_folder("export"))
            assert read_output_lines(f"{tmp_path}/latest/export") != [text]
            draft.publish()
            assert read_output_lines(f"{tmp_path}/latest/export") == [text]
        draft = store.begin()
        draft.withdraw("export")
        draft.publish()
        assert not (tmp_path / "latest" / "export").exists()
        assert [
            read_output_lines(store.version(version).folder("export"))
            for version in (1, 2)
        ] == [["first"], ["second"]]

    def test_rejects_concurrent_write(self, store):
        first_draft = store.begin()
        second_draft = store.begin()
        first_draft.publish()
        with pytest.raises(ConcurrentWriteError):
            second_draft.publish()


class TestUpserts:
    ROWS = [order(f"O{month}", day=f"2030-0{month}-15") for month in (1, 2, 3)]

    @pytest.fixture(autouse=True)
    def partitioned_at_any_size(self, spark):
        spark.conf.set(PARTITION_SETTING, "0")
        yield
        spark.conf.unset(PARTITION_SETTING)

    def upserted(self, store, rows) -> dict[str, set[str]]:
        """Upsert orders and return the table's file paths by month partition."""
        draft = begin_ledger_draft(store)
        numbered_rows = [(*row, line_id) for line_id, row in enumerate(rows)]
        upsert_rows(
            draft,
            ORDERS,
            make_dataframe(
                store.spark, ORDERS.schema.add("line_id", LONG), numbered_rows
            ),
            "line_id",
        )
        paths = draft.publish().read("orders").inputFiles()
        return {
            month: {path for path in paths if f"month=2030-{month}" in path}
            for month in ("01", "02", "03")
        }

    def test_corrections_rewrite_only_affected_partitions(self, spark, store):
        files_before = self.upserted(store, self.ROWS)
        files_after = self.upserted(
            store,
            [
                order("O2", "5", "2030-02-01"),
                correction := order("O2", "7", "2030-02-01"),
            ],
        )
        assert [
            month
            for month in files_before
            if files_before[month] and files_before[month] == files_after[month]
        ] == ["01", "03"]
        assert_same_rows(
            store.current().read("orders"),
            make_dataframe(spark, ORDERS, [*self.ROWS[::2], correction]),
        )

    def test_order_moved_to_another_partition_is_not_duplicated(self, spark, store):
        files_before = self.upserted(store, self.ROWS)
        files_after = self.upserted(
            store, [moved_order := order("O1", day="2030-03-01")]
        )
        assert not files_after["01"] and files_after["02"] == files_before["02"]
        assert_same_rows(
            store.current().read("orders"),
            make_dataframe(spark, ORDERS, [*self.ROWS[1:], moved_order]),
        )

    def test_merges_only_conflicting_keys(self, spark, store, monkeypatch):
        def upsert_spy(current_df, batch_df, *args):
            merge_counts.append((current_df.count(), batch_df.count()))
            return upsert(current_df, batch_df, *args)

        merge_counts = []
        new_orders = [order(f"N{i}") for i in range(50)]
        self.upserted(store, existing_orders := [order(f"O{i}") for i in range(50)])
        monkeypatch.setattr(upserts, "upsert", upsert_spy)
        self.upserted(
            store, [order("N0", "5"), *new_orders, correction := order("O0", "7")]
        )
        assert merge_counts == [(1, 3)]
        assert_same_rows(
            store.current().read("orders"),
            make_dataframe(
                spark, ORDERS, [correction, *existing_orders[1:], *new_orders]
            ),
        )

    def test_ids_and_amounts_are_not_dictionary_encoded(self, store):
        (path,) = self.upserted(store, [order(f"O{i}") for i in range(50)])["01"]
        column_chunks = (
            pq.read_metadata(unquote(urlparse(path).path))
            .row_group(0)
            .to_dict()["columns"]
        )
        plain_columns = [
            chunk["path_in_schema"]
            for chunk in column_chunks
            if not chunk["has_dictionary_page"]
        ]
        assert plain_columns == ["order_id", "customer_id", "order_amount"]

    def test_compacts_partition_with_too_many_small_files(
        self, spark, store, monkeypatch
    ):
        monkeypatch.setattr(upserts, "_MOST_SMALL_FILES", 1)
        rows = [order(f"O{i}") for i in range(3)]
        assert [len(self.upserted(store, [row])["01"]) for row in rows] == [1, 2, 1]
        assert_same_rows(
            store.current().read("orders"), make_dataframe(spark, ORDERS, rows)
        )

    @pytest.mark.parametrize("partitions", [[], ["order_date"]])
    def test_adopted_table_is_partitioned_by_month_without_modifying_source(
        self, spark, store, tmp_path, partitions
    ):
        make_dataframe(spark, ORDERS, self.ROWS).write.partitionBy(*partitions).parquet(
            source_path := str(tmp_path / "source")
        )
        adopted_df = adopt_ledger(store, {ORDERS: source_path}).read("orders")
        assert all("month=" in path for path in adopted_df.inputFiles()) == bool(
            partitions
        )
        assert all(self.upserted(store, [correction := order("O1", "7")]).values())
        assert_same_rows(
            store.current().read("orders"),
            make_dataframe(spark, ORDERS, [*self.ROWS[1:], correction]),
        )
        assert_same_rows(
            spark.read.parquet(source_path).select(ORDERS.columns),
            make_dataframe(spark, ORDERS, self.ROWS),
        )


class TestScratch:
    def test_materialize_writes_to_checkpoint_dir(self, spark):
        (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert urlparse(path).path.startswith(spark.conf.get("spark.checkpoint.dir"))

    def test_temporary_folder_cleanup_preserves_siblings(self, spark):
        sibling_folder = scratch_folder(spark, "neighbour")
        with temporary_folder(spark, "test") as folder:
            materialize(spark.range(1), folder)
        assert Path(sibling_folder).exists() and not Path(folder).exists()

    def test_scope_cleans_up_data_materialized_by_its_threads(self, spark):
        with scratch_scope(spark):
            scoped_paths = map_concurrently(
                spark,
                lambda row_count: materialize(spark.range(row_count)).inputFiles()[0],
                [1, 2],
            )
        unscoped_path = materialize(spark.range(1)).inputFiles()[0]
        assert [
            Path(urlparse(path).path).exists()
            for path in (*scoped_paths, unscoped_path)
        ] == [False, False, True]

    def test_cluster_requires_checkpoint_dir(self):
        cluster_session = SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch_folder(cluster_session, "test")


class TestCsv:
    def test_columns_resolve_by_name_and_missing_discount_defaults_to_zero(
        self, spark, tmp_path
    ):
        content = (
            "\ufeffstatus,memo,order_amount,quantity,product_category,order_date,customer_id,order_id\n"
            'pending,x,5, 1 ,"a ""b"",\nc\\",2030-01-01,,O1\n'
        )
        (tmp_path / "orders.csv").write_text(content, encoding="utf-8")
        expected = (
            1,
            "O1",
            None,
            "2030-01-01",
            'a "b",\nc\\',
            " 1 ",
            "5",
            "0",
            "pending",
            None,
        )
        assert to_tuples(read_delivered(spark, str(tmp_path), ORDERS)) == [expected]

    def test_ignores_extra_columns_with_empty_or_duplicate_names(self, spark, tmp_path):
        (tmp_path / TARGETS.file_name).write_text(
            f"memo,{','.join(TARGETS.columns)},memo,a.b,\nx,a,b,c,d,y,z,\n"
        )
        assert to_tuples(read_delivered(spark, str(tmp_path), TARGETS)) == [
            (1, *"abcd", None)
        ]

    def test_malformed_record_has_raw_text_and_null_fields(self, spark, tmp_path):
        # The malformed records are synthetic test data.
        records = ["1,a,b,c,d", "2,a,1,204.50,c,d", "3,a,b", "four,a,b,c,d"]
        (tmp_path / TARGETS.file_name).write_text(
            "\n".join([f"line_id,{','.join(TARGETS.columns)}", *records, ""])
        )
        expected_malformed = [
            (line_id, None, None, None, None, text)
            for line_id, text in zip((2, 3, None), records[1:], strict=True)
        ]
        df = read_delivered(spark, str(tmp_path), TARGETS)
        assert_same_rows(df, [(1, *"abcd", None), *expected_malformed])

    def test_missing_file_or_column_raises_invalid_input(self, spark, tmp_path):
        with pytest.raises(InvalidInput, match="orders.csv is missing"):
            read_delivered(spark, str(tmp_path), ORDERS)
        (tmp_path / "orders.csv").write_text(HEADER.replace("status", "state"))
        with pytest.raises(InvalidInput, match="lacks the columns status"):
            read_delivered(spark, str(tmp_path), ORDERS)

    def test_mismatched_headers_fail_instead_of_swapping_values(self, spark, tmp_path):
        (folder := tmp_path / TARGETS.file_name).mkdir()
        (folder / "1.csv").write_text(",".join(TARGETS.columns) + "\na,b,c,d\n")
        (folder / "2.csv").write_text(
            ",".join(reversed(TARGETS.columns)) + "\nh,g,f,e\n"
        )
        with pytest.raises(InvalidInput, match="differ in their header"):
            read_delivered(spark, str(tmp_path), TARGETS)

    def test_line_ids_are_sequential_across_files_and_splits(self, spark, tmp_path):
        (folder := tmp_path / TARGETS.file_name).mkdir()
        for file_name, line_ids in (
            ("b.csv", range(301, 2001)),
            ("a.csv", range(1, 301)),
        ):
            (folder / file_name).write_text(
                "\n".join(
                    [",".join(TARGETS.columns), *(f"x,1,1,{n}" for n in line_ids)]
                )
            )
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
            df = read_delivered(spark, str(tmp_path), TARGETS)
            assert_same_rows(
                df.select("line_id", "target_order_count"),
                [(n, str(n)) for n in range(1, 2001)],
            )

    @pytest.mark.parametrize("split_bytes", [7, 300, 2**27])
    def test_parsing_is_independent_of_split_size(self, spark, tmp_path, split_bytes):
        # These edge-case fields are synthetic test data.
        fields = [
            "a",
            "",
            " ",
            '5" disk',
            '""',
            '"a""b,"',
            '"x\r\ny"',
            '"\n"',
            '"\n\n,""\n \n"',
            '"q"r"s',
            "é",
        ]
        choices = random.Random(0).choices
        records = [
            ",".join(choices(fields, k=3))
            + choices(["\n", "\r\n", "\n\n", "\r\n  \r\n"])[0]
            for _ in range(40)
        ]
        content = "\ufeff\n" + "\r\n" * 5 + 'a,"b",c\r\n' + "".join(records)
        (path := tmp_path / "file.csv").write_bytes(content.encode())
        with path.open(newline="", encoding="utf-8-sig") as file:
            header, *expected = (
                record for record in csv.reader(file) if len(record) > 1
            )
        with configured(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
            parsed = read_records(spark, str(path))
            rows = sorted(
                parsed.rows.withColumn("task", spark_partition_id()).collect()
            )
        assert (
            parsed.header,
            [[field or "" for field in row.fields] for row in rows],
        ) == (header, expected)
        assert len({row.task for row in rows}) >= min(
            3, path.stat().st_size // split_bytes
        )

    def test_changed_splits_between_scans_fail_instead_of_misnumbering(
        self, spark, tmp_path
    ):
        (path := tmp_path / "file.csv").write_text("a\n" * 100)
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
            parsed = read_records(spark, str(path))
        with pytest.raises(Exception, match="splits have changed"):
            parsed.rows.collect()

    def test_unclosed_quote_raises_invalid_input(self, spark, tmp_path):
        (path := tmp_path / "file.csv").write_text('a,b\n1,"2\n3,4\n')
        with pytest.raises(InvalidInput, match="never closed"):
            read_records(spark, str(path))

    def test_export_round_trip_preserves_empty_strings_and_row_order(
        self, spark, tmp_path
    ):
        rows = [("", 1), (None, 2), ("a\r\nb", 3), ('"', 4)]
        write_csv(
            make_dataframe(spark, KEY_VALUE_SCHEMA, rows),
            folder := str(tmp_path / "export"),
            ["value"],
        )
        assert_same_rows(
            read_csv(spark, folder, KEY_VALUE_SCHEMA, "place"),
            [(*row, row[1]) for row in rows],
        )

    def test_archive_replay_preserves_special_characters(self, spark, tmp_path):
        values = [
            "".join(characters) for characters in product('a,"\\ #\r\n\0', repeat=3)
        ]
        raw_df = make_dataframe(
            spark,
            TARGETS.raw_schema,
            make_raw_rows((value, None, "x", value) for value in values),
        )
        unpack_as_single_delivery(spark, {TARGETS: raw_df}, str(tmp_path))
        expected = [(*row, None) for row in to_tuples(raw_df.drop("delivery_date"))]
        assert_same_rows(read_delivered(spark, str(tmp_path), TARGETS), expected)

    def test_export_is_globally_sorted_and_counts_rows_once(
        self, strained_spark, tmp_path
    ):
        df = strained_spark.range(500).selectExpr("(id * 37) % 500 AS number")
        assert write_csv(df, folder := str(tmp_path / "export"), ["number"]) == 500
        assert [line for line in read_output_lines(folder) if line != "number"] == [
            str(number) for number in range(500)
        ]

    def test_empty_export_has_header(self, spark, tmp_path):
        assert (
            write_csv(
                make_dataframe(spark, KEY_VALUE_SCHEMA, []),
                folder := str(tmp_path / "export"),
                ["key"],
            )
            == 0
        )
        assert read_output_lines(folder) == ["key,value"]


class TestUploads:
    def test_quarantines_invalid_files_and_malformed_records(
        self, spark, store, tmp_path
    ):
        (folder := tmp_path / "uploads").mkdir()
        (folder / "good.csv").write_bytes(
            f"\ufeff{HEADER}\r\n\r\nshort,record\r\n1,2,3,4,5,6,7,8".encode()
        )
        (folder / "narrow.csv").write_text(
            "order_id,customer_id,order_date,product_category,quantity\n1,2,3,4,5\n"
        )
        (folder / "unclosed.csv").write_text(f'{HEADER}\n"never closed,2\n')
        snapshot = uploads.ingest_uploads(store, read_uploads(spark, str(folder)))

        def read_sorted_rows(table_name):
            return sorted(
                (Path(file_name).name, *rest)
                for file_name, *rest in to_tuples(snapshot.read(table_name))
            )

        assert read_sorted_rows(uploads.RECORDS) == [("good.csv", 2, *"12345678")]
        assert read_sorted_rows(uploads.REJECTED_FILES) == [
            ("narrow.csv", ["order_amount", "status"])
        ]
        assert read_sorted_rows(uploads.MALFORMED_RECORDS) == [
            ("good.csv", 1, "short,record", 8, 2),
            ("unclosed.csv", 1, '"never closed,2', 8, 2),
        ]

    def test_large_quoted_field_is_parsed_intact(self, spark, store):
        large_field = 'say "a",\r\n' * 50_000
        content = HEADER + '\n1,2,3,"' + large_field.replace('"', '""') + '",5,6,7,8\n'
        records_df = uploads.ingest_uploads(
            store, make_dataframe(spark, UPLOAD_SCHEMA, [("a", content)])
        ).read(uploads.RECORDS)
        assert records_df.first().product_category == large_field
