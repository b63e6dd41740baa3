"""Variants of the sample tables. All rows here, including the malformed ones, are synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from edgeloom.sources.tables import SCHEMAS

SMALLEST, LARGEST = -(2**63), 2**63 - 1
NOON = datetime(2026, 1, 10, 12)
ONE_MINUTE_PAST_NOON = datetime(2026, 1, 10, 12, 1)
NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_ROWS = {
    "courses": [
        (SMALLEST, None, None, None, None),
        (LARGEST, "hydr ", "HYDR 690 ", "", 3),
        (0, "", "HYDR 101", 'Quotes "and", commas', 2**31 - 1),
        (1, "HYDR", "HYDR 690", "e\u0301 and \u00e9", 2**31 - 1),
        (2, "\uff21", "OPEN 100", "x" * 30_000, 4),
        (3, "\U0001f35c", "LOOP 100", "Only a loop", 5),
        (4, "LONE", "LONE 100", "Only unknown ends", 5),
    ],
    "prereqs": [
        (SMALLEST, LARGEST, "required", 0, None),
        (LARGEST, SMALLEST, " Required ", 0, None),
        (2, SMALLEST, "REQU\u0131RED", 2**31 - 1, NOON),
        (2, LARGEST, "REQU\u0131RED", 2**31 - 1, NOON),
        (LARGEST, 1, "REQUIRED\n", 2**31 - 1, NOON),
        (1, 0, None, None, None),
        (1, 0, None, None, None),
        (3, 3, "REQUIRED", -1, NOON),
        (3, 3, "REQUIRED", -1, NOON),
        (4, 99, "REQUIRED", 1, NOON),
        (99, 4, "REQUIRED", 1, NOON),
        (99, 99, "REQUIRED", 1, NOON),
        (4, None, None, 1, NOON),
        (None, None, None, None, None),
        (None, None, None, None, None),
    ],
    "prereq_edits": [
        (1, "put", 1, 0, "ADVISED", 3, NOON),
        (2, "drop", 1, 0, "ADVISED", 3, NOON),
        (3, "put", 3, 3, None, None, ONE_MINUTE_PAST_NOON),
        (3, "put", 3, 3, None, None, ONE_MINUTE_PAST_NOON),
        (4, "drop", 3, 3, None, None, NOON),
        (5, "PUT", 4, 99, "ADVISED", 1, NOON),
        (6, None, 4, 99, "ADVISED", 1, NOON),
        (7, "drop", 4, None, None, None, NOON),
        (8, "drop", 99, 4, None, None, None),
    ],
    "chain_states": [
        ("", None, None, None),
        ("odd/a", "A", -1, "entry"),
        ("odd/A", "Capital A", -1, "Exit"),
        ("odd/a ", "Padded A", -1, "exit"),
        ("odd/stuck", "No way out", -1, "entry"),
        ("\uff21", "Sorts before the noodles by code point", -2, "inside"),
        ("\U0001f35c", "Noodles", -2, "inside"),
    ],
    "chain_edges": [
        ("odd/a", "odd/A", 0.5),
        ("odd/a", "odd/a ", 0.25),
        ("odd/a", "odd/a ", 0.25),
        ("odd/A", "", 40.0),
        ("odd/A", "odd/a", NAN),
        ("odd/a ", "odd/a", 1.0),
        ("odd/stuck", "odd/a", INFINITY),
        ("odd/stuck", "odd/A", 0.0),
        ("odd/stuck", "odd/stuck", None),
        ("", "", -INFINITY),
        ("\uff21", "\U0001f35c", 1.0),
        ("\U0001f35c", "\uff21", 1.0),
        ("odd/a", "odd/unknown", 0.1),
        (None, None, None),
    ],
    "visit_steps": [
        (3, -1, -1, "odd/a", NOON),
        (2, -1, -1, "odd/A", NOON),
        (2, -1, -1, "odd/A", NOON),
        (1, -1, -1, "odd/a ", ONE_MINUTE_PAST_NOON),
        (1, -1, -1, "odd/a ", ONE_MINUTE_PAST_NOON),
        (4, -2, None, "odd/stuck", NOON),
        (5, -2, None, None, NOON),
        (6, -2, None, "odd/stuck", ONE_MINUTE_PAST_NOON),
        (7, -3, -1, "odd/unknown", NOON),
        (8, None, -1, "odd/a", NOON),
        (9, -4, -1, "odd/a", None),
    ],
    "graph_files": [
        ("odd/null.csv", "courses", None),
        ("odd/empty.csv", "courses", ""),
        ("odd/no-kind.csv", None, "Node,Type,Name,Label\n50,A,B,C"),
        (
            "odd/courses.csv",
            "courses",
            "\ufeffNode,Type,Name,Label\r\n"
            '+10, A ,"B,1","say ""hi"""\r\n010," A ","B,1","say ""hi"""\r\n\r\n'
            '11,A,B,\n11,A,B,""\n12,A,B,\n12,A,B,C\n13,A,B\n14,A,B,C,\n \n'
            " 15,A,B,C\n16.0,A,B,C\n9223372036854775808,A,B,C\n\u0661,A,B,C\n,A,B,C\n"
            '17,#,back\\slash,"ends in\\"\n18,null,NaN,\\N\n19,A,car\rriage,C\n'
            f"{SMALLEST},,,\n4,LONE,LONE 100,\n20,A,B,{'y' * 30_000}",
        ),
        (
            "odd/prereqs.csv",
            "prereqs",
            '\n1,2,\n1,2,\n-0,"3",A \n1,,A\nx,2,A\n1,2\n,,\n1,2e0,A\n',
        ),
        (
            "odd/states.csv",
            "chain_states",
            'id,Name\ns,S\ns,S\ns ,\n"t,u",T\nv,V\nv,\n,W\n#x,X\n',
        ),
        (
            "odd/edges.csv",
            "chain_edges",
            'src,dst,weight\ns,s ,1e-1\ns,"t,u",.5\ns,#x,1.\ns,s,+0\ns,v,0.1\nv,s,0.1\n'
            "s,s,1.01\ns,s,NaN\ns,s, 0.5\ns,s,0.5d\ns,s,\ns,s,0x1p-1\ns,s,1e999\n",
        ),
    ],
}


def write_edge_case_tables(source_dir, target_dir):
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        records = [
            dict(zip(table.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS[name]
        ]
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(extended, f"{target_dir}/{name}.parquet")
    return str(target_dir)


def write_empty_tables(source_dir, target_dir):
    for name in SCHEMAS:
        empty = pq.read_schema(f"{source_dir}/{name}.parquet").empty_table()
        pq.write_table(empty, f"{target_dir}/{name}.parquet")
    return str(target_dir)
