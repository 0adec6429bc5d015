"""Small edge-case tables. All values and corrupted text are synthetic test data."""

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

FEATURE_TYPES = {
    "f001": pa.int32(),
    "f002": pa.int32(),
    "f003": pa.int32(),
    "f004": pa.float64(),
    "f005": pa.float64(),
    "f006": pa.float64(),
}
HEADER = ",".join(["ID", *(f"f{number:03d}" for number in range(1, 321)), "TARGET"])
START_TIME = datetime(2024, 3, 4)

NODE_TYPE = pa.struct(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "feature_no": pa.int32(),
        "threshold": pa.float64(),
        "leaf_value": pa.float64(),
    }
)


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def table(rows, **column_types) -> pa.Table:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def line_table(lines: list[str]) -> pa.Table:
    file_names = ("a.txt", "A.txt", "b c.txt")
    rows = [
        (1000 + i, file_names[i % 3], i // 3 + 1, line) for i, line in enumerate(lines)
    ]
    return table(
        rows,
        line_id=pa.int64(),
        file_name=pa.string(),
        line_no=pa.int64(),
        line=pa.string(),
    )


def satisfaction(rows) -> pa.Table:
    return table(rows, id=pa.int64(), **FEATURE_TYPES, target=pa.int32())


def customer_feed(rows) -> pa.Table:
    timestamp_types = {
        "taken_at": pa.timestamp("us"),
        "received_at": pa.timestamp("us"),
    }
    return table(
        rows, snapshot_id=pa.int64(), id=pa.int64(), **timestamp_types, **FEATURE_TYPES
    )


def score_log(rows) -> pa.Table:
    key_types = {"score_id": pa.int64(), "run_id": pa.int64(), "id": pa.int64()}
    score_types = {
        "raw_score": pa.float64(),
        "probability": pa.float64(),
        "label": pa.int32(),
    }
    return table(rows, **key_types, scored_at=pa.timestamp("us"), **score_types)


def csv_line(key="7", target="0", **features) -> str:
    fields = [features.get(f"f{number:03d}", "0") for number in range(1, 321)]
    return ",".join([key, *fields, target])


INVALID_NUMBERS = (
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    "４２",
    "−1",
    "1 2",
    ".",
    "1e",
)
INVALID_PAIRS = (
    "3",
    "3:",
    ":3",
    "3:1:2",
    "3.0:1",
    "3:NaN",
    "3:1e999",
    "3:1 #",
    "3:1\u00a04:1",
)

CSV_STATUS_CASES = [
    (HEADER.replace("f002", " Age\t") + "\r", "header"),
    (HEADER, "header"),
    (" ID ,cut short", "header"),
    ("", "blank"),
    (" \t\r", "blank"),
    ("\u00a0", "field_count"),
    (",", "field_count"),
    ("0", "field_count"),
    (csv_line() + ",", "field_count"),
    (csv_line() * 40, "field_count"),
    (HEADER.lower(), "bad_id"),
    ("," * 321, "bad_id"),
    (csv_line(key="7.0"), "bad_id"),
    (csv_line(key="9223372036854775808"), "bad_id"),
    (csv_line(key="-9223372036854775809", f001="NA"), "bad_id"),
    *((csv_line(f320=text), "bad_feature") for text in INVALID_NUMBERS),
    (csv_line(f001="1\x0b", target="9"), "bad_feature"),
    *(
        (csv_line(target=text), "bad_target")
        for text in ("", "-1", "9", "0.5", "yes", "1\u2028")
    ),
    (csv_line(key="0"), "valid"),
    (
        csv_line(
            key="+9223372036854775807", target="+1.0e0\r", f003="9007199254740993"
        ),
        "valid",
    ),
    (csv_line(key=" -9223372036854775808\t", target="-0", f004="2147483648"), "valid"),
    (
        csv_line(key="007", f005="-2147483648", f006="0.0", f007="12.", f008="-.5E+1"),
        "valid",
    ),
    (
        csv_line(f009="99999999999999999999", f010=" 0 ", f011="1e-999", f012="\n3"),
        "valid",
    ),
]

SPARSE_STATUS_CASES = [
    ("", "blank"),
    (" \t\r", "blank"),
    (" #1 2:3", "comment"),
    *(
        (f"{label} 1:1", "bad_label")
        for label in ("-1", "2", "?", "NaN", "1d", "１", "")
    ),
    *((f"1 {pairs}", "bad_pair") for pairs in INVALID_PAIRS),
    ("1 2147483648:1", "bad_pair"),
    ("1 5:1 2:x", "bad_pair"),
    *(
        (f"0 {pairs}", "bad_index")
        for pairs in ("0:1", "-2147483648:1", "2:1 2:1", "3:-1 2:1")
    ),
    ("1 2:-0.25 700:3", "valid_signed"),
    ("1", "valid"),
    ("-0 \r", "valid"),
    ("\t+1.0  +2:-0.0\t007:2.5E-1 9:0 ", "valid"),
    ("0 " + " ".join(f"{index}:1" for index in range(1, 601)), "valid"),
]


def edge_case_tables() -> dict[str, pa.Table]:
    """Build tables mixing valid rows, nulls, duplicates, hot keys, ties, constants and bad lines."""
    rng = np.random.default_rng(7)
    return {
        "satisfaction": _edge_case_satisfaction(rng),
        "satisfaction_csv": line_table(
            [line for line, _ in CSV_STATUS_CASES] + _csv_lines(rng)
        ),
        "sparse_lines": line_table(
            [line for line, _ in SPARSE_STATUS_CASES] + _sparse_lines(rng)
        ),
        "customer_feed": _edge_case_feed(rng),
        "score_log": _edge_case_scores(rng),
        **_model_tables(),
    }


def invalid_tables() -> dict[str, pa.Table]:
    """Build data tables with no valid rows, plus the shared model tables."""
    invalid_features = (1, None, 0, nan, 0.0, -inf)
    return {
        "satisfaction": satisfaction(
            [(1, *invalid_features, None), (2, *invalid_features, 9)]
        ),
        "satisfaction_csv": line_table(["", "1,2,3"]),
        "sparse_lines": line_table(["# nothing", "2 1:1"]),
        "customer_feed": customer_feed(
            [(1, 5, START_TIME, START_TIME, *invalid_features)] * 2
        ),
        "score_log": score_log(
            [(1, 1, 1, START_TIME, nan, nan, 1), (2, 1, 1, None, 0.5, 0.5, None)]
        ),
        **_model_tables(),
    }


def single_class_tables() -> dict[str, pa.Table]:
    """Build training tables that contain only the negative class."""
    keys = range(1, 30)
    return {
        "satisfaction": satisfaction(
            [(key, key, 0, 0, 1.0, 0.0, 0.0, 0) for key in keys]
        ),
        "satisfaction_csv": line_table(
            [csv_line(str(key), f001=str(key)) for key in keys]
        ),
        "sparse_lines": line_table([f"0 {key}:1" for key in keys]),
    }


def _features(rng, label: int) -> list:
    """Generate a count, a flag, a constant 0, an amount, a constant 0.1 and a large-offset value."""
    amount = (
        round(float(rng.normal(label, 2.0)) * 100, 2) if rng.random() < 0.6 else 0.0
    )
    flag = int(rng.random() < 0.2 + 0.4 * label)
    return [
        int(rng.poisson(1 + label)),
        flag,
        0,
        amount,
        0.1,
        1e6 + float(rng.integers(5)),
    ]


def _edge_case_satisfaction(rng) -> pa.Table:
    labels = (rng.random(150) < 0.3).astype(int).tolist()
    rows = [
        (-5 if i % 3 == 0 else i, *_features(rng, y), y) for i, y in enumerate(labels)
    ]
    rows += rows[:5] + [(2**62, 1, 0, 0, -0.0, 0.1, 1e6, 1)]
    rows += [(900, *_features(rng, 0), target) for target in (None, None, -1, 9)]
    rows += [(901, 1, 1, 0, value, 0.1, 1e6, 1) for value in (None, nan, inf, -inf)]
    return satisfaction([*rows, (902, None, 1, 0, 1.0, 7.0, 0.0, 0)])


def _csv_lines(rng) -> list[str]:
    lines = []
    for key in range(100, 190):
        label = int(rng.random() < 0.4)
        values = map(str, _features(rng, label))
        features = dict(zip(("f100", "f101", "f102", "f103", "f104", "f105"), values))
        lines.append(csv_line(str(key), str(label), f106=str(label), **features))
    return lines + lines[:6]


def _sparse_lines(rng) -> list[str]:
    lines = []
    for label in rng.integers(2, size=90):
        indices = np.unique(rng.integers(1 + 5 * label, 25 + 5 * label, size=6))
        lines.append(
            " ".join([str(label), *(f"{i}:{rng.integers(1, 9) / 4}" for i in indices)])
        )
    return lines + lines[:6]


def _edge_case_feed(rng) -> pa.Table:
    rows = []
    for snapshot_id in range(60):
        taken_at = (
            None
            if snapshot_id % 11 == 0
            else START_TIME + timedelta(days=int(rng.integers(4)))
        )
        features = _features(rng, snapshot_id % 2)
        if snapshot_id % 13 == 5:
            features[3] = (None, nan, inf)[snapshot_id % 3]
        customer_id = 0 if snapshot_id % 3 == 0 else int(rng.integers(1, 15))
        rows.append(
            (
                snapshot_id,
                customer_id,
                taken_at,
                START_TIME + timedelta(days=9),
                *features,
            )
        )
    return customer_feed(rows + rows[::7] + [rows[1]] * 20)


def _edge_case_scores(rng) -> pa.Table:
    def sample_probability(label):
        return float(rng.beta(2 + 2 * label, 3))

    samplers_by_run = {
        1: sample_probability,
        2: lambda label: round(sample_probability(label) * 4) / 4,
        3: lambda label: 0.5,
        4: lambda label: sample_probability(label) ** 200,
        5: lambda label: 0.5,
        99: sample_probability,
    }
    scores = []
    for run_id, sampler in samplers_by_run.items():
        for label in rng.integers(2, size=150 if run_id == 1 else 40).tolist():
            probability = sampler(label)
            scores.append((run_id, round(probability - 0.5, 1), probability, label))
    scores += [(6, 0.2, 0.2, 0), (6, 0.9, 0.9, 0), (8, 1.0, 1.0, 9)]
    scores += [
        (2, -0.0, -0.0, 1),
        (2, 0.0, 0.0, 0),
        (2, inf, 1.0, 1),
        (2, 1e300, -1.0, 0),
    ]
    scores += [
        (1, None, 0.3, 1),
        (1, nan, nan, 1),
        (1, 0.3, None, 0),
        (1, 0.3, 0.3, None),
    ]
    rows = [
        (
            i,
            run_id,
            i,
            None if i % 17 == 0 else START_TIME + timedelta(hours=i % 61),
            *score,
        )
        for i, (run_id, *score) in enumerate(scores)
    ]
    return score_log(rows + rows[::25])


def _model_tables() -> dict[str, pa.Table]:
    runs = [
        (1, "logistic", 1, 1, 0, None, 0.5),
        (2, "tree", 1, 1, 1, 0.01, 1.0),
        (3, "logistic", 2, 4, 0, 0.3, 0.8),
        (4, "bayes", 1, 0, None, 0.05, 0.5),
        (5, "logistic", 2, 2, 0, 0.1, 0.0),
        (6, "forest", 3, 0, 0, None, None),
        (7, "boosted", 1, 1, 2, 0.02, 0.0),
        (8, "logistic", None, 1, None, 0.0, 0.0),
    ]
    centers = [1.0, 0.5, 0.0, 20.0, 0.1, 1e6]
    scales = [1.5, 0.5, 0.0, 150.0, 0.0, 1.4]
    weights = [0.7, -0.4, 3.0, 0.0, 2.0, 0.3]
    linear_models = [
        (1, "unscaled", -0.5, [0.0] * 6, [1.0] * 6, [0.5, 1.0, 0.0, 0.01, 0.0, 0.0]),
        (2, None, -1.0, centers, scales, weights),
        (3, "short", 0.0, centers[1:], scales, weights),
        (4, "with a gap", 0.0, centers, [None, *scales[1:]], weights),
        (5, "diverged", 0.0, centers, scales, [inf, *weights[1:]]),
        (6, "no intercept", nan, centers, scales, weights),
    ]

    stump = [(0, 1, 1, 1.0, None), (0, 2, None, None, 0.25), (0, 3, None, nan, 0.75)]
    deep_tree = [(1, 1, 4, 0.0, nan), (1, 3, 2, 0.5, None), (1, 2, None, None, 0.75)]
    deep_tree += [(1, 7, None, None, 0.875), (1, 6, None, None, 0.125)]
    invalid_trees = [
        [],
        stump + stump[:1],
        stump[1:],
        stump[:2],
        [*stump, None],
        [*stump, (None, 1, None, None, 0.5)],
        [(0, 1, 7, 1.0, None), *stump[1:]],
        [(0, 1, 0, 1.0, None), *stump[1:]],
        [(0, 1, 1, None, None), *stump[1:]],
        [*stump[:2], (0, 3, None, None, inf)],
        [*stump, (0, 2**31 - 1, 1, 0.0, None)],
    ]
    tree_models = [
        (1, "tree", stump),
        (2, "forest", deep_tree + stump),
        (3, "boosted", [*stump, *deep_tree, (5, 1, None, None, -1.25)]),
        (4, "tree", [(0, 1, None, None, 0.5)]),
        (5, "Tree", stump),
        *((10 + i, "tree", nodes) for i, nodes in enumerate(invalid_trees)),
    ]

    doubles = pa.list_(pa.float64())
    search_types = {
        "search_id": pa.int64(),
        "candidate": pa.int32(),
        "fold": pa.int32(),
    }
    penalty_types = {"reg_param": pa.float64(), "elastic_net": pa.float64()}
    term_types = {
        "intercept": pa.float64(),
        "centers": doubles,
        "spreads": doubles,
        "weights": doubles,
    }
    return {
        "model_runs": table(
            runs, run_id=pa.int64(), family=pa.string(), **search_types, **penalty_types
        ),
        "linear_models": table(
            linear_models, model_id=pa.int64(), model_name=pa.string(), **term_types
        ),
        "tree_models": table(
            tree_models,
            model_id=pa.int64(),
            family=pa.string(),
            nodes=pa.list_(NODE_TYPE),
        ),
    }
