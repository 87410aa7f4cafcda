"""End-to-end CLI tests, from argument parsing to published tables."""

import json

import pytest

from protkin.cli import build_parser, main
from protkin.plans.catalog import QUERIES
from protkin.sources.delimited import TSV
from tests.support import at, setting, tuples, write_rows, write_tables

PROTEINS = [("A", "1.1.1.1", "1;2;3;"), ("B", "", "1;2;3;4;"), ("C", "", "3;4;")]


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command in the test Spark session and return its printed report."""

    def run_command(*args):
        timezone_key = "spark.sql.session.timeZone"
        with setting(spark, timezone_key, spark.conf.get(timezone_key)):
            main(list(map(str, args)))
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_command


@pytest.fixture
def export(tmp_path):
    lines = ["\t".join((accession, *[""] * 7, *rest)) for accession, *rest in PROTEINS]
    path = tmp_path / "export.tsv"
    path.write_text("\n".join(["\t".join(TSV.header), *lines, "too\tshort"]))
    return path


@pytest.mark.parametrize("form", ["tsv", "tsv-lines"])
def test_builds_and_queries_graph_from_export(
    spark, run, export, store, tmp_path, form
):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"spark.protkin.test": form}))
    args = ("--input", export, "--input-format", form, "--settings", settings_path)
    report = run("build-graph", *args, "--output", store.root, "--threshold", 0.3)
    assert (report["pairs"], report["annotations"], report["rejected_records"]) == (
        2,
        1,
        1,
    )
    assert spark.conf.get("spark.protkin.test") == form
    assert run("show", "--output", store.root)["build_graph"] == report
    assert "too" in run("show", "--output", store.root, "--table", "rejected_records")
    output_path = tmp_path / "saved"
    run(
        "query",
        "nodes_by_ec",
        "--data",
        store.root,
        "--number",
        "1.1.1.1",
        "--save",
        output_path,
    )
    assert tuples(spark.read.parquet(str(output_path)), "protein_id") == [
        ("A",),
        ("B",),
    ]


def test_similarity_threshold_is_inclusive(run, export):
    report = run(
        "similar-pairs", "--input", export, "--input-format", "tsv", "--threshold", 0.5
    )
    assert report == {"pairs": 2}


def test_loads_export(run, export, store):
    report = run("load-export", "--input", export, "--output", store.root)
    assert report == {"accepted_records": 3, "rejected_records": 1}


def test_collects_pages_from_files(run, store, tmp_path):
    (tmp_path / "1.json").write_text('{"results": [\n{"primaryAccession": "A"}, {}]}\n')
    (tmp_path / "2.json").write_text("no answer")
    report = run(
        "collect-pages", "--input", tmp_path / "*.json", "--output", store.root
    )
    assert (report["results"], report["failed_pages"]) == (2, 1)


def test_builds_graph_from_flat_files(run, store, tmp_path):
    hits_path = tmp_path / "hits.txt"
    enzymes_path = tmp_path / "enzymes.txt"
    hits_path.write_text('A\tD1\t"name\t1\t9\nB\tD1\tname\t\t\n')
    enzymes_path.write_text("CC   Notes\n//\nID   1.1.1.1\nDR   A, A_NAME;\n//\n")
    input_args = ("--associations", hits_path, "--enzymes", enzymes_path)
    run("build-graph-from-flat-files", *input_args, "--output", store.root)
    assert tuples(store.read("domain_nodes"), "protein_id", "ec_numbers", "origin") == [
        ("A", ["1.1.1.1"], "own"),
        ("B", ["1.1.1.1"], "propagated"),
    ]


def test_saved_model_predicts_on_new_export(run, export, store, tmp_path):
    training_entries = [{"accession": "X", "ec_number": "1.9", "interpro": "1;2"}]
    data_dir = write_tables(tmp_path / "data", protein_entries=training_entries)
    model_dir = tmp_path / "model"
    run("query", "ec_class_model", "--data", data_dir, "--output", model_dir)
    args = ("--input", export, "--input-format", "tsv", "--model", model_dir)
    report = run("predict-classes", *args, "--output", store.root)
    assert (report["predictions"], report["tested"], report["accuracy"]) == (3, 1, 1)


def test_stream_ingests_files_added_between_runs(run, store, tmp_path):
    (input_dir := tmp_path / "arrivals").mkdir()
    for delivery_id, hour in enumerate([5, 1]):
        delivery = {
            "delivery_id": delivery_id,
            "published_at": at(hour),
            "accession": "A",
        }
        write_rows(input_dir / f"{delivery_id}.parquet", "entry_feed", [delivery])
        run(
            "stream",
            "--job",
            "latest-entries",
            "--input",
            input_dir,
            "--output",
            store.root,
        )
    assert tuples(store.read("latest_entries"), "delivery_id", "deliveries") == [(0, 2)]


def test_interleaved_streaming_and_batch_jobs_update_same_graph(
    run, data_dirs, store, tmp_path
):
    def stage_input(subdir, table, row):
        (tmp_path / subdir).mkdir(exist_ok=True)
        write_rows(
            tmp_path / subdir / f"{next(iter(row.values()))}.parquet", table, [row]
        )
        return ("--input", tmp_path / subdir, "--output", store.root)

    def make_load(load_id, source, target):
        endpoints = {
            "protein1": {"protein_id": source},
            "protein2": {"protein_id": target},
        }
        return {"load_id": load_id, "similarity": 0.5, **endpoints}

    merge_args = ("stream", "--job", "merge-loads", "--data", data_dirs["empty"])
    run(*merge_args, *stage_input("loads", "pair_loads", make_load(1, "A", "B")))
    run(
        "merge-loads",
        "--data",
        store.root,
        *stage_input("batch", "pair_loads", make_load(2, "B", "C")),
    )
    deletion = {"edit_id": 1, "edited_at": at(0), "kind": "delete", "protein_id": "A"}
    run("stream", "--job", "apply-edits", *stage_input("edits", "node_edits", deletion))
    run(*merge_args, *stage_input("loads", "pair_loads", make_load(3, "C", "D")))
    assert tuples(store.read("graph_edges"), "src", "dst") == [("B", "C"), ("C", "D")]
    assert tuples(store.read("graph_nodes"), "protein_id") == [("B",), ("C",), ("D",)]


def test_updates_and_deletes_proteins_by_id(run, store, tmp_path):
    nodes = [
        {"protein_id": protein_id, "organism": "one", "gene_names": "old"}
        for protein_id in "AB"
    ]
    edges = [
        {"edge_id": n, "src": "A", "dst": dst, "similarity": 1}
        for n, dst in enumerate("BX")
    ]
    data_dir = write_tables(tmp_path / "graph", graph_nodes=nodes, graph_edges=edges)
    path_args = ("--data", store.root, data_dir, "--output", store.root)
    assert run("delete-protein", "--protein", "X", *path_args)["deleted"] == 0
    assert (
        run("update-protein", "--protein", "A", "--domains", "1", "2", *path_args)[
            "updated"
        ]
        == 1
    )
    assert run("delete-protein", "--protein", "B", *path_args)["deleted"] == 1
    columns = ("protein_id", "organism", "gene_names", "domains")
    assert tuples(store.read("graph_nodes"), *columns) == [
        ("A", "one", None, ["1", "2"])
    ]
    assert tuples(store.read("graph_edges"), "dst") == [("X",)]


def test_parser_resolves_every_query_by_name():
    parser = build_parser()
    for name, query in QUERIES.items():
        assert parser.parse_args(["query", name, "--data", "folder"]).action is query


@pytest.mark.parametrize("settings", ["[]", '{"memory": "8g"}', '{"spark.x": {}}', "{"])
def test_invalid_settings_file_exits_with_error(run, tmp_path, settings):
    (path := tmp_path / "settings.json").write_text(settings)
    with pytest.raises(SystemExit) as exc_info:
        run("show", "--output", tmp_path, "--settings", path)
    assert exc_info.value.code == 1
