"""Synthetic edge-case tables with nulls, duplicates, skewed keys and malformed text."""

import hashlib
import random
from datetime import datetime

import pyarrow.parquet as pq

from tests.support import VALID_LINE, get_data_folder, form, line

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_LINES = [
    "",
    " \t\r",
    f"  {VALID_LINE}\r",
    VALID_LINE.replace(" ", "\t \r"),
    VALID_LINE.replace(" ", "\xa0", 1),
    f"{VALID_LINE} {VALID_LINE}",
    "A11 6 A34",
    "1:2:three",
    line(duration_months="6.0"),
    line(duration_months="+006.000000", credit_risk="+02.0"),
    *[
        line(age_years=age)
        for age in (
            "NA",
            "na",
            "0",
            "-0",
            "-1",
            "1.5",
            "1.",
            ".5",
            "1e2",
            "1234567890",
            "٣",
        )
    ],
    *[line(purpose=code) for code in ("NA", "A999", "a43", "A11", "A4", 'é,"x"')],
    *[line(credit_risk=outcome) for outcome in ("NA", 0, 3, 1.5, 12)],
]
EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "A43 ",
    "a43",
    "A11",
    'car, "new"',
    "two\nlines",
    "cr\rlf\r\n",
    "\\",
    "${x}'",
    "not declared",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "\xa0",
    "-7.9",
    "+12",
    " 12　",
    "1e3",
    "1e999",
    "1e19",
    "9" * 30,
    "0" * 30 + "5",
    "1 2",
    "٣",
    "NaN",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "  ",
    "A",
    "ANNA-lena o'Neil 3rd",
    " Große ",
    "😀A😀 b",
    "x" * 70,
    'say "hi", twice\n',
]
EDGE_CASE_DATES = [
    None,
    "",
    " 2024-02-29 ",
    "2023-02-29",
    "2024-1-5",
    "0999-01-01",
    "1582-10-10",
    "13/25/2024",
    "jAN 5,2024",
]


def _read_shared_rows(table_name: str) -> list[dict]:
    return pq.read_table(
        f"{get_data_folder('sf0.001')}/{table_name}.parquet"
    ).to_pylist()


def _inject_random_values(
    rows: list[dict], rng: random.Random, **values_by_column: list
) -> list[dict]:
    """Overwrite each given column with a randomly chosen value in about a third of the rows."""
    return [
        row
        | {
            column: rng.choice(values)
            for column, values in values_by_column.items()
            if rng.random() < 1 / 3
        }
        for row in rows
    ]


def _build_raw_tables() -> dict[str, list[dict]]:
    lines_by_file = {
        1: EDGE_CASE_LINES,
        2: ["", " "],
        3: [VALID_LINE, line(credit_risk=2), VALID_LINE],
        -4: [line(credit_risk=2)] * 200,
    }
    line_rows = [
        {"file_id": file_id, "line_no": line_no, "line": text}
        for file_id, texts in lines_by_file.items()
        for line_no, text in enumerate(texts, 1)
    ]
    checksums = {
        file_id: hashlib.sha256(
            "".join(f"{text}\n" for text in texts).encode()
        ).hexdigest()
        for file_id, texts in lines_by_file.items()
    }
    file_rows = [
        {"file_id": 1, "pinned_sha256": checksums[1], "expected_rows": 3},
        {"file_id": 2, "pinned_sha256": checksums[2].upper(), "expected_rows": 0},
        {"file_id": 3, "pinned_sha256": None, "expected_rows": 3},
        {"file_id": -4, "pinned_sha256": checksums[-4]},
        {"file_id": 5, "pinned_sha256": hashlib.sha256(b"").hexdigest()},
    ]
    noncontiguous_rows = [
        {"file_id": 6, "line_no": line_no, "line": VALID_LINE}
        for line_no in (7, 70_000, 10**12)
    ]
    noncontiguous_rows.append(
        {"file_id": 6, "line_no": 8, "line": line(job="two\nlines", housing="%0A%25")}
    )
    return {
        "raw_lines": (line_rows + noncontiguous_rows + _read_shared_rows("raw_lines"))[
            ::-1
        ],
        "raw_files": file_rows + _read_shared_rows("raw_files"),
    }


def _build_feature_change(pair: tuple | None) -> dict | None:
    return pair and {"feature": pair[0], "new_value": pair[1]}


def _build_form_tables() -> dict[str, list[dict]]:
    variants = [form(credit_amount=amount) for amount in EDGE_CASE_AMOUNTS] + [
        form(purpose=code) for code in EDGE_CASE_CODES
    ]
    variants += [
        form(extra_fields=names)
        for names in ([], [None], [None, "is_bad_risk"], ["Credit_Risk"])
    ]
    variants += [{}, form(age_years="17", job=None), form()]
    submissions = [
        {
            "submission_id": submission_id,
            "session_id": submission_id % 3 or None,
            "submitted_at": datetime(2024, 3, 1, 23, 59),
            **variant,
        }
        for submission_id, variant in enumerate(variants)
    ]
    change_sets = [
        None,
        [],
        [None],
        [(None, "1")],
        [("age_years", None)],
        [("age_years", "1"), ("age_years", " 70 ")],
    ]
    change_sets += [
        [("credit_risk", "1")],
        [("Age_Years", "1")],
        [("credit_amount", "9000")],
    ]
    scenarios = [
        {
            "scenario_id": 100 * i + j,
            "submission_id": submission_id,
            "changes": changes and list(map(_build_feature_change, changes)),
        }
        for i, submission_id in enumerate([None, -1, 0, len(submissions) - 1])
        for j, changes in enumerate(change_sets)
    ]
    return {
        "submissions": submissions * 3 + _read_shared_rows("submissions"),
        "scenarios": scenarios + _read_shared_rows("scenarios"),
    }


def _build_film_rows(rng: random.Random) -> list[dict]:
    vocabulary = [f"w{i}" for i in range(120)]
    frequencies = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    texts = [
        " ".join(rng.choices(vocabulary, frequencies, k=rng.randint(1, 14)))
        for _ in range(300)
    ]
    texts += ["the same old story"] * 40 + [
        f"the same old story part{i}" for i in range(40)
    ]
    texts += [
        None,
        None,
        "",
        "a b c",
        "It's THE end\xa0of\tthe_line…",
        "solitary",
        "Éclair éclair 42 ½½",
        "w0",
        "w0 w0",
    ]
    rng.shuffle(texts)
    return [
        {
            "film_id": 3 * i,
            "title": f"Film {i % 50}" if i % 7 else None,
            "description": text,
        }
        for i, text in enumerate(texts)
    ]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    applicants = _inject_random_values(
        _read_shared_rows("applicants")[:500],
        rng,
        branch_id=[1, 1, 1, None],
        applied_at=[None],
        purpose=EDGE_CASE_CODES,
        savings_status=EDGE_CASE_CODES,
        credit_amount=[None, 0, -5, 1000, 1000, 1000],
        dependents=[None],
    )
    applicants += [
        applicants[1] | {"applicant_id": -i, "credit_amount": 700}
        for i in range(1, 200)
    ]
    score_log = _inject_random_values(
        _read_shared_rows("score_log"),
        rng,
        probability=[None, NAN, -0.1, 1.1, -0.0, 0.0, 0.29, 0.5, 0.57, 0.58, 1.0],
    )
    good_risk_id = next(
        row["applicant_id"] for row in applicants if row["credit_risk"] == 1
    )
    score_log += [
        {
            "applicant_id": good_risk_id,
            "model_name": f"only_{fold}",
            "fold": fold,
            "probability": 0.2,
        }
        for fold in (0, 1)
    ]
    bills = _inject_random_values(
        _read_shared_rows("bills"),
        rng,
        payment_id=[None, "P1", "P1", "-7", "+", "", "9" * 60],
        total_bill=[None, NAN, INFINITY, -INFINITY, 0.0, 20.0, 20.0],
        tip=[None, NAN, 2.0],
        smoker=[None, "", " YES "],
        day_name=[None, "Sun", "Sun "],
        payer_name=EDGE_CASE_NAMES,
        card_ref=[
            None,
            "",
            "A",
            "B",
            "AB",
            "ab",
            "😀BC",
            "ABC",
            "ABCDEFGH",
            "ABCDEFXY",
            "XBCDEFGY",
            "XBCDEYGZ",
        ],
        paid_on=EDGE_CASE_DATES,
    )
    bills += [
        bills[0] | {"row_id": -i, "tip": rng.choice([None, NAN])} for i in range(1, 100)
    ]
    embedding_rows = _read_shared_rows("embeddings")[:60]
    edge_case_vectors = [
        None,
        [],
        [0.5] * 63,
        [None] * 64,
        [NAN] * 64,
        [INFINITY] * 64,
        embedding_rows[0]["embedding"],
    ]
    return {
        "applicants": applicants,
        "score_log": score_log + score_log[:50] * 3,
        "bills": bills,
        "films": _build_film_rows(rng),
        "embeddings": _inject_random_values(
            embedding_rows, rng, embedding=edge_case_vectors, label=[None, 3]
        ),
        **_build_raw_tables(),
        **_build_form_tables(),
    }
