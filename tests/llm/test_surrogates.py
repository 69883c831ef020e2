"""Names are replaced with all their parts, wherever the text mentions them."""

import re

import pytest
from starmart.llm.surrogates import find_entities, replace_entities


# The people below are made up for the test.
@pytest.mark.parametrize(("text", "names"), [
    ("Mr John Smith called. Later Smith left, and John's dog too.", "John Smith Smith John"),
    ("Mr O'Brien and Mr O’Brien", "O'Brien O’Brien"),
    ("Mrs Anna Maria Berg met Berg's friend BERG.", "Anna Maria Berg Berg BERG"),
    ("Frau Müller-Lüdenscheidt kam. Müller ging.", "Müller Lüdenscheidt Müller"),
    ("Herr Ludwig van Holm spielt. Holm übt.", "Ludwig Holm Holm"),
    ("Mr J. Smith wrote. J is a letter.", "J Smith"),
    ("Mr Brown wore brown shoes. Monday came.", "Brown"),
    ("Smith met Mr Smith Mrs Jones", "Smith Smith Jones"),
    ("Madame Anna Petit, le chien d'Anna", "Anna Petit Anna"),
    ("Госпожа Анна Иванова пришла. Иванова ушла.", "Анна Иванова Иванова"),
])
def test_all_parts_and_mentions_of_a_name_are_found(text, names):
    assert [text[s:e] for s, e, _, _ in find_entities(text)] == names.split(" ")


def test_mentions_of_one_person_keep_one_surrogate():
    text, n = replace_entities("Mr John Smith called. Later Smith left with John. Mr John waved.", "key", {})
    first, family, later, again, waved = re.fullmatch(
        r"Mr (\w+) (\w+) called\. Later (\w+) left with (\w+)\. Mr (\w+) waved\.", text).groups()
    assert n == 5 and family == later and first == again == waved and {first, family}.isdisjoint({"John", "Smith"})


def test_addresses_that_start_with_a_name_stay_addresses():
    found = find_entities("Mr Smith, Smith@mail.example")
    assert [kind for _, _, kind, _ in found] == ["latin family", "email"]
