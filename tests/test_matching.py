import random

import pytest

from deliverylens.operators.components import connected_components
from deliverylens.operators.similar import similar_texts
from deliverylens.plans import identity, people


def distance(a, b):
    """Characters to insert, delete or replace, by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def _edited(rng, text, edits):
    for _ in range(edits):
        i = rng.randrange(len(text) + 1)
        text = rng.choice([text[:i] + text[i + 1:], text[:i] + rng.choice("abcd") + text[i:], text[:i] + rng.choice("abcd") + text[i + 1:]])
    return text


@pytest.mark.parametrize("lengths", [(0, 6), (12, 20), (36, 46), (90, 130)])
def test_similar_texts_equal_all_pairs(spark, lengths):
    rng = random.Random(lengths[0])
    given = ["".join(rng.choices("abcd", k=rng.randint(*lengths))) for _ in range(40)]
    asked = [_edited(rng, text, rng.randrange(5)) for text in given for _ in range(3)]
    got = similar_texts(spark.createDataFrame([(t,) for t in [*asked, None]], "a string"), spark.createDataFrame([(t,) for t in [*given, None]], "g string")).collect()
    want = {(a, g, distance(a, g)) for a in asked for g in given if distance(a, g) <= 2}
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 40


def test_names_with_typing_errors(spark):
    known = [("Ada Lovelace", "ada@x.example"), ("Ada Lovelaces", "twin@x.example"), ("Émile Zola", "emile@x.example")]
    typed = spark.createDataFrame([("ada loveace",), ("emile zola",), ("ada lovelacess",), ("nobody",)], "typed_name string")
    got = {r.typed_name: tuple(r)[1:] for r in identity.similar_people(typed, spark.createDataFrame(known, "nom string, email string")).collect()}
    assert got == {"ada loveace": ("ada@x.example", 1, 0), "emile zola": ("emile@x.example", 0, 0), "ada lovelacess": ("twin@x.example", 1, 0), "nobody": (None, None, 0)}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    random.Random(1).shuffle(chain)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain + star + [(9, 9), (None, 3)], "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 700)}


def test_accounts_linked_through_a_chain(spark):
    # One person: an author id with two addresses, one of which the tracker knows under another name's account.
    commits = spark.createDataFrame([("id1", "B@x.example"), ("id1", '"c@x.example"'), ("id2", "not an address"), ("id1", "b@x.example")], "author string, email string")
    history = spark.createDataFrame([("c@x.example", "T9", "Last First"), (None, "T9", "first  LAST"), ("", " ", "Non assigné"), ("unknown@bank.tn", "T1", "Non assigné")],
                                    "AssigneeEmail string, AssigneeAccountID string, Assignee string")
    got = {(r.kind, r.account): (r.person, r.accounts) for r in identity.linked_accounts(history, commits).collect()}
    one = ("b@x.example", 5)
    assert got == {("author", "id1"): one, ("email", "b@x.example"): one, ("email", "c@x.example"): one, ("tracker", "T9"): one, ("name", "first last"): one,
                   ("author", "id2"): ("id2", 1), ("tracker", "T1"): ("T1", 1)}


def test_totals_of_people_with_and_without_tickets(spark):
    commits = spark.createDataFrame([("s1", "id1", "old@x.example"), ("s2", "id1", "old@x.example"), ("s3", "id2", None)], "sha string, author string, email string")
    facts = spark.createDataFrame([("s1", "a@x.example", True), ("s2", "a@x.example", False), ("s3", None, False)], "sha string, canonical_email string, is_linked boolean")
    mrs = spark.createDataFrame([("id1", "merged", 4.0), (" NEW@x.example", "merged", 2.0), ("id1", "opened", 9.0), ("gone", "merged", 1.0)],
                                "author string, state string, merge_time_hours double")
    features = spark.createDataFrame([("A@x.example",), ("unknown@bank.tn",), (" ",)], "AssigneeEmail string")
    aliases = spark.createDataFrame([("old@x.example", "a@x.example"), ("a@x.example", "a@x.example")], "alias_email string, canonical_email string")
    directory = spark.createDataFrame([("a@x.example", "Ann")], "email string, nom string")
    got = {tuple(r) for r in people.contributor_totals(facts, commits, mrs, features, aliases, directory).collect()}
    assert got == {("a@x.example", "Ann", 2, 1, 2, 1, 4.0, 1, False), ("new@x.example", None, 0, 0, 1, 1, 2.0, 0, True), (None, None, 1, 0, 1, 1, 1.0, 2, False)}
