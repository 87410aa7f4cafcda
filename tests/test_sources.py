"""Tests for file readers and writers. The malformed records and pages are synthetic."""

import gzip

import pytest

from protkin.jobs import ingest
from protkin.operators.graph.model import Graph
from protkin.schemas import ENTRY_COLUMNS
from protkin.sources import bulk_files, delimited, flat_files
from protkin.sources.delimited import CSV, TSV
from protkin.sources.tables import read_table
from tests import brute_force
from tests.odd_tables import TEXTS
from tests.support import (
    assert_same_rows,
    at,
    create_table_df,
    collect_rows,
    read_table_rows,
    tuples,
)

EDGE_CASE_TEXTS = [
    *TEXTS,
    "a\rb",
    "\r",
    "\n",
    " ",
    '""',
    '\\"',
    "é\U0001d400",
    "x" * 50_000,
]


@pytest.mark.parametrize("data", ["given", "odd"])
def test_tsv_ingest_parses_every_field(results, data_dirs, data):
    expected = brute_force.accepted_records(
        read_table_rows(data_dirs[data], "export_files"), TSV
    )
    assert_same_rows(results("tsv_export_ingest", data), expected)


@pytest.mark.parametrize("data", ["given", "odd"])
def test_csv_ingest_produces_trimmed_domain_lists(results, data_dirs, data):
    expected = brute_force.accepted_records(
        read_table_rows(data_dirs[data], "export_files"), CSV
    )
    for record in expected:
        record["domains"] = [
            domain.strip() for domain in brute_force.pieces(record.pop("interpro"))
        ]
    assert_same_rows(results("csv_export_ingest", data), expected)


@pytest.mark.parametrize("form", [TSV, CSV], ids=lambda form: form.name)
def test_ingest_is_idempotent_for_accepted_and_rejected_records(
    spark, data_dirs, store, form
):
    files = read_table_rows(data_dirs["odd"], "export_files")
    records_df = delimited.parse_bodies(
        create_table_df(spark, "export_files", files), form
    )
    first_run, second_run = (
        ingest.ingest_records(records_df, form, store) for _ in range(2)
    )
    assert first_run == second_run
    expected = [
        (
            file["file_id"],
            "no accession" if has_all_fields else "wrong number of fields",
        )
        for file in files
        if file["file_format"] == form.name
        for fields in brute_force.parse_records(file["body"], form)
        if not (has_all_fields := len(fields) == len(form.columns)) or fields[0] is None
    ]
    assert tuples(store.read(ingest.REJECTED_RECORDS), "file_id", "reason") == sorted(
        expected
    )
    accepted_df = store.read(ingest.ACCEPTED_RECORDS)
    assert accepted_df.count() == len(brute_force.accepted_records(files, form))


def test_preserves_quotes_in_unquoted_fields_and_very_long_fields(spark):
    names = ['5" long', 'say "a', '""' * 50_000 + "\n" * 50_000]
    lines = [
        "header",
        *(f"P\t\t\t{name}" + "\t" * 6 for name in (*names[:2], f'"{names[2]}"')),
    ]
    file = {"file_id": 1, "file_format": "tsv", "body": "\n\n".join(lines)}
    records_df = delimited.parse_bodies(
        create_table_df(spark, "export_files", [file]), TSV
    )
    actual = tuples(delimited.get_accepted_records(records_df), "protein_names")
    assert actual == sorted(zip([*names[:2], names[2].replace('""', '"')]))


@pytest.mark.parametrize("form", [TSV, CSV], ids=lambda form: form.name)
def test_plain_and_gzip_files_match_parsed_bodies(spark, data_dirs, tmp_path, form):
    files = read_table_rows(data_dirs["given"], "export_files")
    for file in (file for file in files if file["file_format"] == form.name):
        opener, suffix = (gzip.open, ".gz") if file["file_id"] % 2 else (open, "")
        with opener(tmp_path / f"{file['file_id']}.txt{suffix}", "wb") as stream:
            stream.write(file["body"].encode())
    actual_df = delimited.get_accepted_records(
        delimited.read_records(spark, str(tmp_path), form)
    )
    expected = [
        {n: r[n] for n in form.columns}
        for r in brute_force.accepted_records(files, form)
    ]
    assert_same_rows(collect_rows(actual_df.select(*form.columns)), expected)


@pytest.mark.parametrize("form", [TSV, CSV], ids=lambda form: form.name)
def test_export_round_trip(spark, tmp_path, form):
    rows = [
        dict.fromkeys(ENTRY_COLUMNS, text) | {"seq_length": "1"}
        for text in EDGE_CASE_TEXTS
    ]
    export_dir = tmp_path / "export"
    delimited.write_export(
        create_table_df(spark, "protein_entries", rows), str(export_dir), form, "gzip"
    )
    header = form.separator.join(form.header) + "\n"
    parts = [
        gzip.decompress(part.read_bytes()).decode() for part in export_dir.glob("*.gz")
    ]
    assert parts and all(part.startswith(header) for part in parts)
    expected = [{name: row[name] or None for name in form.columns} for row in rows]
    assert_same_rows(
        collect_rows(delimited.read_export(spark, str(export_dir), form)), expected
    )


def test_new_dump_overwrites_previous_dump(spark, store):
    rows = [
        {"accession": "P1", "organism": "one"},
        {"accession": "P2", "organism": "two"},
    ]
    for organism in ("one", "two"):
        ingest.dump_organism(
            create_table_df(spark, "protein_entries", rows * 2), organism, store
        )
    assert tuples(ingest.load_dump(store), "accession") == [("P2",)]


def test_bulk_files_round_trip(spark, data_dirs, tmp_path):
    domain_lists = [None, [], ["D1", " D1", "D1"]]
    nodes = [
        {
            "protein_id": f"P{n}",
            "organism": text,
            "domains": domain_lists[n % 3],
            "num_domains": n or None,
        }
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edges_df = read_table(spark, data_dirs["odd"], "graph_edges")
    graph = Graph(create_table_df(spark, "graph_nodes", nodes), edges_df)
    bulk_files.write_graph(graph, str(tmp_path))
    loaded_graph = bulk_files.read_graph(spark, str(tmp_path))
    assert list(map(tuples, loaded_graph)) == list(map(tuples, graph))
    assert (
        (tmp_path / "edges_header.csv")
        .read_text()
        .startswith(":START_ID,:END_ID,similarity")
    )


def test_failed_pages_are_recorded_and_valid_pages_published_as_csv(spark, store):
    valid_body = '{"results": [{"primaryAccession": "P1", "sequence": {"length": 7}}]}'
    truncated_body = valid_body[:-2]
    responses = [
        (200, valid_body),
        (500, valid_body),
        (None, None),
        (200, truncated_body),
        (200, "[]"),
        (200, "{}"),
    ]
    pages = [
        {"page_id": page_id, "fetched_at": at(0), "status_code": status, "body": body}
        for page_id, (status, body) in enumerate(responses)
    ]
    ingest.collect_pages(create_table_df(spark, "api_pages", pages), store)
    assert tuples(
        store.read(ingest.FAILED_PAGES), "page_id", "status_code", "reason"
    ) == [
        (1, 500, "request failed"),
        (2, None, "request failed"),
        (3, 200, "unreadable body"),
        (4, 200, "unreadable body"),
    ]
    published_df = delimited.read_export(
        spark, store.snapshot().location(ingest.PROTEIN_CSV), CSV
    )
    assert tuples(published_df, "accession", "seq_length", "organism") == [
        ("P1", "7", None)
    ]


def test_enzyme_file_yields_same_labels_as_records_table(
    spark, results, data_dirs, tmp_path
):
    records = sorted(
        read_table_rows(data_dirs["odd"], "enzyme_records"),
        key=lambda r: r["record_id"],
    )
    path = tmp_path / "enzymes.txt"
    path.write_bytes("".join(record["record_text"] for record in records).encode())
    labels_df = flat_files.enzyme_labels(flat_files.read_enzyme_file(spark, str(path)))
    assert_same_rows(collect_rows(labels_df), results("enzyme_labels", "odd"))
