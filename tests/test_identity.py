"""Tests for identity resolution against ground truth. All people are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from math import comb
from string import ascii_uppercase

from docketry.plans.people import tenant_identity_resolution
from tests.support import collect_sorted_rows, write_test_tables

ELM, OAK, ASH = (
    f"{street} Town, OR 97201" for street in ("1 Elm St Apt 2", "5 Oak Rd", "9 Ash Ln")
)


def resolve_person_ids(spark, tmp_dir, records: list[tuple]) -> list[int | None]:
    """Return the resolved person ID for each (name, address, landlords, court) record.

    Each record gets its own case unless it has a case code as a fifth element.
    """
    overviews, parties = {}, []
    for party_id, (name, addr, landlords, court, *case_code) in enumerate(records):
        case = {
            "case_code": case_code[0] if case_code else f"C{party_id}",
            "case_year": 2022,
        }
        overviews[case["case_code"]] = {**case, "location": court}
        parties.append(
            {
                **case,
                "id": party_id,
                "name": name,
                "addr": addr,
                "party_side": "Defendant",
            }
        )
        for landlord in landlords.split(" and "):
            plaintiff = {
                "id": -len(parties),
                "name": landlord,
                "party_side": "Plaintiff",
            }
            parties.append(case | plaintiff)
    data_dir = write_test_tables(
        tmp_dir, case_overviews=overviews.values(), case_parties=parties
    )
    person_ids = dict(
        collect_sorted_rows(
            tenant_identity_resolution(spark, data_dir), "id", "person_id"
        )
    )
    return [person_ids[party_id] for party_id in range(len(records))]


def test_matching_rules_and_edge_cases(spark, tmp_path, small_is_hot):
    people = {
        "typos, spellings, an initial and two moves": [
            ("Marlowe, Jordan T", ELM, "A", "Lane"),
            ("Marlwoe, Jordan", "1 ELM STREET #2 Town, OR", "B", "Lane"),
            ("Jordan Márlowe", ELM, "C", "Lane"),
            ("Jordan, Marlowe", ELM, "C", None),
            ("Marlowe, J", ELM, "D", "Lane"),
            ("MARLOWE, JORDAN, Jr", OAK, "E", "Lane"),
            ("Marlowe, Jordan", ASH, "F", "Polk"),
        ],
        "a relative at that address": [("Marlowe, Casey", ELM, "A", "Lane")],
        "a parent": [
            ("Quill, Robin A", ASH, "A", "Lane"),
            ("Quill, Robin A", None, "A", "Lane"),
        ],
        "their child": [("Quill, Robin B", ASH, "A", "Lane")],
        "one of two siblings": [("Vale, Dana", OAK, "A", "Lane")],
        "the other sibling": [("Vale, Drew", OAK, "A", "Lane")],
        "an initial that fits both": [("Vale, D", OAK, "A", "Lane")],
        "a common name": [
            ("Roe, Sam", ELM, "A", "Lane"),
            ("Roe, Sam", None, "A", "Lane"),
            ("Roe, Sam", None, "A and Z", "Lane"),
            ("Roe, Sam", None, "Y and Z", "Lane"),
        ],
        "a typo in a short name": [
            ("Cruz, Jose", ELM, "A", "Lane"),
            ("Cruz, Jsoe", ELM, "B", "Lane"),
        ],
        "a typo in a very long name": [
            (f"{'Abc' * 100}, Kim", ELM, "A", "Lane"),
            (f"{'Abc' * 99}Ab, Kim", ELM, "B", "Lane"),
        ],
        "one of two in a case": [
            ("Garcia, Mario", ELM, "A", "Lane", "joint"),
            ("Garcia, Mario", OAK, "B", "Lane"),
        ],
        "the other, a letter apart": [
            ("Garcia, Maria", ELM, "A", "Lane", "joint"),
            ("Garcia, Maria", OAK, "B", "Lane"),
        ],
        "a usual first name": [("Ng, Jon", ASH, "A", "Lane")],
        "another usual one, a letter apart": [("Ng, Jan", ASH, "A", "Lane")],
        "a namesake with another landlord": [("Roe, Sam", OAK, "B", "Lane")],
        "a namesake who moves in a small court": [
            ("Roe, Sam", ASH, "A", "Coos"),
            ("Roe, Sam", None, "B", "Coos"),
        ],
    }
    overlapping_names = [
        name for part in ("Al", "Bo", "Cy") for name in (f"Roe, {part}", f"{part}, Sam")
    ]
    overlapping_names += [
        f"{last}{first}, {first}"
        for last in ("Mac", "Fitz")
        for first in ("Jon", "Jan")
    ]
    unrelated_names = [f"{letter}ee, {letter}oo" for letter in ascii_uppercase]
    people |= {
        name: [(name, None, "G", "Lane")]
        for name in (*overlapping_names, *unrelated_names)
    }
    placeholder_records = [
        (name, ELM, "A", "Lane") for name in ("All Occupants", "", None)
    ]
    true_ids = [person for person, records in people.items() for _ in records]
    predicted_ids = resolve_person_ids(
        spark, tmp_path, [*sum(people.values(), []), *placeholder_records]
    )
    assert (
        predicted_ids[len(true_ids) :] == [None] * 3
        and None not in predicted_ids[: len(true_ids)]
    )
    assert (
        len(set(zip(true_ids, predicted_ids)))
        == len(set(predicted_ids[: len(true_ids)]))
        == len(people)
    )


def test_precision_and_recall_on_a_simulated_population(spark, tmp_path):
    rng = random.Random(2)

    def random_name() -> str:
        return "".join(
            rng.choice("bdklmnrstv") + rng.choice("aeiou") for _ in range(3)
        ).title()

    def random_tenancy() -> tuple[str, str]:
        return f"{rng.randrange(900)} {rng.choice(streets)} St Town, OR", rng.choice(
            landlords
        )

    last_names, first_names, streets, landlords = (
        [random_name() for _ in range(n)] for n in (400, 120, 20, 60)
    )
    true_ids, records = [], []
    for person_id in range(1500):
        last = rng.choice(last_names)
        first = rng.choice(first_names)
        initial = rng.choice("ABCDEFGH")
        tenancy = random_tenancy()
        court = f"Court {rng.randrange(4)}"
        for _ in range(rng.choice([1, 1, 2, 4])):
            tenancy = random_tenancy() if rng.random() < 0.2 else tenancy
            noisy_names = [
                f"{last[:2]}{last[3:]}, {first}",
                f"{first} {last}",
                f"{last}, {first[0]}",
            ]
            name = rng.choice(
                [f"{last}, {first}", f"{last}, {first} {initial}"] * 8 + noisy_names
            )
            true_ids.append(person_id)
            records.append((name, *tenancy, court))
    predicted_ids = resolve_person_ids(spark, tmp_path, records)
    true_pairs, predicted_pairs, true_positives = (
        sum(comb(size, 2) for size in Counter(labels).values())
        for labels in (true_ids, predicted_ids, zip(true_ids, predicted_ids))
    )
    assert (
        true_positives / predicted_pairs > 0.98 and true_positives / true_pairs > 0.92
    )
