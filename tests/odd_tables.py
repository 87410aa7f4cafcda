"""Small synthetic test tables with edge cases: nulls, duplicates, ties and malformed text."""

import csv
import io
import json
from random import Random

from protkin.schemas import ENTRY_COLUMNS
from protkin.sources.delimited import CSV, TSV, ExportFormat
from tests.support import Record, at

# The last two sort differently as UTF-8 and as UTF-16.
IDS = [f"P{index:02d}" for index in range(56)] + [
    "p01",
    " P02",
    "é",
    "\uff21",
    "\U0001d400",
]
DOMAINS = [f"IPR10010{index}" for index in range(1, 10)] + [f"D{n}" for n in range(30)]
EDGE_CASE_DOMAINS = [
    "",
    " ",
    "\t",
    "\u00a0",
    "\u3000 ",
    " D1",
    "D1 ",
    "d1",
    "IPR100001",
    "IPR100001",
]
LABELS = [
    "2.7.91.1",
    "2.7.91.12",
    "2.7.-.-",
    "3.1.1.1; 2.7.91.1",
    "3.1.1.1",
    "1.1.1.n2",
]
EDGE_CASE_LABELS = [
    "",
    " ",
    "; ",
    "3.1.1.1; 3.1.1.1",
    "3.1.1.1;2.7.91.1",
    "9.1.1.1",
    "x",
    "2.x.1.1",
]
TEXTS = [
    None,
    "",
    " lead",
    "trail ",
    'a "b"',
    '"',
    "c:\\d\\",
    "a\tb",
    "a\nb",
    "a\r\nb",
    "a,b",
    "#",
]
LENGTHS = ["10", "011", "12", "13", "12\n", "-1", "1,204", "9" * 10, None]
SEQUENCES = [
    None,
    "",
    "MKV",
    "wchkmy",
    "AAWCHKMYAAWCHKMY",
    "éWCHKMY",
    "ACDEFGHIKLMNPQRSTVWY" * 40,
]
SEARCH_TERMS = {
    "protein": IDS,
    "pair": IDS[:6],
    "motif": [
        "WCHKMY",
        "A",
        "é",
        "KV",
        ".*",
        "CHKM",
        "TVWYACDEFG",
        "QRSTVWYACDEFGHIKLMNPQ",
        " ",
    ],
    "gene": ["QZR1", "qzr1", "ABC"],
    "ec": ["2.7.91.1", "3.1.1.1", " "],
    "domain": ["D1", " D1", "IPR100001"],
    "entry_name": ["QZR1_VELTE", " lead"],
    "protein_name": ["Tavorin kinase", "a\nb"],
    "other": ["P01"],
}


def _random_entry(rng: Random, accession: str | None) -> Record:
    start = rng.randrange(len(DOMAINS))
    domains = DOMAINS[start : start + rng.randint(1, 5)] + rng.sample(
        EDGE_CASE_DOMAINS, start % 3
    )
    return {
        "accession": accession,
        "reviewed": rng.choice(
            ["reviewed", "reviewed", "unreviewed", "Reviewed", None]
        ),
        "entry_name": rng.choice(["QZR1_VELTE", "TAV_X", *TEXTS]),
        "protein_names": rng.choice(
            ["Tavorin kinase", "Tavorin kinase 2", "Čtav", *TEXTS]
        ),
        "gene_names": rng.choice(["QZR1", "ABC  QZR1 QZR1", "QZR11", "qzr1", "", None]),
        "organism": rng.choice(
            ["Velmora tessalis"] * 4 + ["velmora tessalis", "", None]
        ),
        "seq_length": rng.choice(LENGTHS),
        "aa_sequence": rng.choice(SEQUENCES),
        "ec_number": rng.choice([None] * 24 + LABELS * 2 + EDGE_CASE_LABELS),
        "interpro": rng.choice(
            [";".join(domains) + ";"] * 6
            + [
                ";".join(domains[::-1] + domains[:1]),
                "IPR100101;IPR100102;IPR100103",
                "; ;",
                None,
            ]
        ),
    }


def _random_node(rng: Random, protein_id: str | None) -> Record:
    entry = _random_entry(rng, protein_id)
    interpro = entry.pop("interpro")
    domains = interpro and rng.choice(
        [interpro.split(";")] * 6 + [[], [None, "D1", None, "D1"]]
    )
    size = rng.choice([len(domains or ())] * 3 + [None, 9])
    return {
        "protein_id": entry.pop("accession"),
        **entry,
        "domains": domains,
        "num_domains": size,
    }


def _random_edges(rng: Random) -> list[Record]:
    forward = [
        (n, min(n + rng.randint(1, 4), 60)) for n in rng.choices(range(8, 60), k=45)
    ]
    # Overlapping and chained cycles, parallel edges, self-loops, and a clique.
    cycles = [(0, 1), (1, 0), (1, 0), (1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4)]
    self_loops = [(6, 6), (6, 6), (5, 5)]
    clique = [(a, b) for a in range(57, 61) for b in range(a + 1, 61)]
    scores = [0.2, 0.5, 0.7, 0.75, 1.0, 0.0, -0.1]
    return [
        {
            "edge_id": index * 7 % 101 - 3,
            "src": IDS[a],
            "dst": IDS[b],
            "similarity": 0.9 if (a, b) in clique else rng.choice(scores),
        }
        for index, (a, b) in enumerate([*forward, *cycles, *self_loops, *clique])
    ]


def _random_delimited_body(rng: Random, fmt: ExportFormat, num_records: int) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_end = "\r\n" if fmt is CSV else "\n"
    writer = csv.writer(
        buffer, delimiter=fmt.separator, lineterminator=line_end, quoting=quoting
    )
    writer.writerow(fmt.header)
    for _ in range(num_records):
        entry = _random_entry(rng, rng.choice([*IDS[:30], None, " "]))
        fields = [entry[name] for name in fmt.columns]
        writer.writerow(rng.choice([fields] * 8 + [fields[:-1], [*fields, "x"], []]))
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def _random_page_bodies(rng: Random) -> list[str | None]:
    def make_result() -> Record:
        entry = _random_entry(rng, rng.choice([*IDS[:9], "NEW", "", None]))
        name = {"fullName": {"value": entry["protein_names"]}}
        cross_refs = [
            {"database": "InterPro", "id": domain} for domain in rng.sample(DOMAINS, 2)
        ]
        fields = {
            "uniProtkbId": entry["entry_name"],
            "proteinDescription": {
                "recommendedName": {
                    **name,
                    "ecNumbers": [{"value": "1.1"}, {}, {"value": "2.2"}],
                }
            },
            "genes": [
                {"geneName": {"value": "G"}},
                {"orfNames": []},
                {"geneName": {"value": "é"}},
            ],
            "organism": {"scientificName": entry["organism"], "taxonId": 1},
            "sequence": {
                "length": rng.choice([3, 10**11, None]),
                "value": entry["aa_sequence"],
            },
            "uniProtKBCrossReferences": [
                *cross_refs,
                {"database": "InterPro"},
                {"id": "X"},
            ],
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.8
        }
        return {"primaryAccession": entry["accession"], **sampled_fields}

    responses = [{"results": [make_result() for _ in range(5)]} for _ in range(2)]
    valid = [json.dumps(responses[0]), json.dumps(responses[1], indent=1)]
    malformed = [
        valid[0][:-1],
        valid[0][:200],
        valid[0] + " x",
        valid[0] * 2,
        f"[{valid[0]}]",
    ]
    empty = [
        '{"results": []}',
        '{"results": null}',
        '{"results": [{}]}',
        "{}",
        "null",
        "",
        None,
    ]
    return [*valid, *valid, *malformed, *empty, "{'results': [{}]}", "<html>"]


def _random_enzyme_text(rng: Random) -> str:
    cross_refs = "".join(f"{accession}, X_Y;  " for accession in rng.sample(IDS, 6))
    ec_number = rng.choice(LABELS[:3] + LABELS[4:])
    lines = [
        rng.choice([f"ID   {ec_number} "] * 5 + ["ID   ", "id   1"]),
        *rng.sample(
            ["DE   One", "DE   ", "DE   two.\r", "ID   9.9", "CC   DR   P03, Z;"], 2
        ),
        f"DR   {cross_refs}",
        rng.choice(["DR   P04 ; , Z;;", "DR  P05, Z;", " DR   P06, Z;", "DR   NOBODY"]),
    ]
    return "\n".join(lines) + "\n//\n"


def build_tables() -> dict[str, list[Record]]:
    """Generate deterministic rows for every input table."""
    rng = Random(7)
    candidate_ids = [*IDS[:12], "NEW", "NEWER", None]
    entries = [_random_entry(rng, accession) for accession in IDS]
    # A family in which exactly four of five labelled proteins share an EC number.
    entries += [
        {"accession": f"F{index}", "interpro": f"F;F;F{index % 2};", "ec_number": label}
        for index, label in enumerate(
            ["4.1.1.1"] * 3 + ["4.1.1.1; 4.1.1.1; 4.2.1.1", "", None]
        )
    ]
    edges = _random_edges(rng)
    hits = [
        {
            "accession": accession,
            "domain_id": domain,
            "start_pos": rng.choice([1, 2, None]),
        }
        for accession in [*IDS[5:], "NEW"]
        for domain in [
            *(_random_entry(rng, accession)["interpro"] or "").split(";"),
            None,
        ]
    ]
    loads = [
        {
            "load_id": index,
            "received_at": at(rng.random()),
            "protein1": _random_node(rng, rng.choice(candidate_ids)),
            "protein2": rng.choice(
                [_random_node(rng, rng.choice(candidate_ids))] * 9 + [None]
            ),
            "similarity": rng.choice([0.5, 1.0, 0.0, None]),
        }
        for index in range(40)
    ]
    for load, edge in zip(loads, edges[-12:], strict=False):
        endpoints = {
            "protein1": _random_node(rng, edge["src"]),
            "protein2": _random_node(rng, edge["dst"]),
        }
        load.update(endpoints, similarity=edge["similarity"])
    edits = [
        {
            **_random_node(rng, rng.choice(candidate_ids)),
            "edit_id": index,
            "edited_at": at(rng.randrange(3)),
            "received_at": at(5),
            "kind": rng.choice(["update"] * 8 + ["delete", "DELETE"]),
        }
        for index in range(50)
    ]
    return {
        "protein_entries": entries + rng.choices(entries, k=12),
        "domain_hits": hits + hits[:20],
        "enzyme_records": [
            {"record_id": 20 - index, "record_text": _random_enzyme_text(rng)}
            for index in range(14)
        ],
        "export_files": [
            {"file_id": 9 - n, "file_name": "f", "file_format": f.name, "body": body}
            for n, (f, size) in enumerate(
                (f, size) for f in (TSV, CSV) for size in (0, 30, 30, 30)
            )
            for body in [_random_delimited_body(rng, f, size)]
        ],
        "api_pages": [
            {
                "page_id": n * 3 + k,
                "fetched_at": at(n % 2),
                "status_code": status,
                "body": body,
            }
            for n, body in enumerate(_random_page_bodies(rng))
            for k, status in enumerate([200, 503, None])
        ],
        "entry_feed": [
            {
                "delivery_id": delivery_id,
                "published_at": at(hour := rng.choice([0, 12, 23.99, 24])),
                "received_at": at(hour + rng.choice([-1, 0, 1, 1.0001, 240])),
                **{name: entry[name] for name in ENTRY_COLUMNS},
            }
            for delivery_id in rng.sample(range(40), 40)
            for entry in [_random_entry(rng, rng.choice(candidate_ids))]
        ],
        "graph_nodes": [
            _random_node(rng, accession) for accession in IDS if accession != "P20"
        ],
        "graph_edges": edges,
        "pair_loads": rng.sample(loads + loads[:9], 49),
        "node_edits": rng.sample(edits + edits[:9], 59),
        "lookup_requests": [
            {
                "request_id": index,
                "kind": kind,
                "term": term,
                "second_term": second_term,
            }
            for index, (kind, term, second_term) in enumerate(
                (kind, term, second_term)
                for kind, terms in SEARCH_TERMS.items()
                for term in [*terms[:: 1 + len(terms) // 30], "", None]
                for second_term in ("P00", "P00", "P01", None)
            )
        ],
    }
