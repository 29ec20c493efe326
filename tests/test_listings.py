"""Word sets that are nearly the same, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from vitrine.operators import listings


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_all_alike_sets_are_found(spark, percent):
    rng = random.Random(percent)
    sets = [rng.sample(range(60), rng.choice([1, 2, 3, 4, 5, 6, 7, 10, 20, 40])) for _ in range(60)]
    for words in sets[:60]:  # and some that differ by a few words
        kept = words[rng.randrange(3):]
        sets += [kept + [w for w in rng.sample(range(60), rng.randrange(4)) if w not in kept] for _ in range(3)]
    sets = [set(words) for words in sets if words]
    found = listings.alike_word_sets(spark.createDataFrame([(i, [str(w) for w in s]) for i, s in enumerate(sets)],
                                                           "set_id long, words array<string>"), percent)
    assert sorted(map(tuple, found.collect())) == [(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets))
                                                   if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]


def test_short_sets_meet_only_where_they_share_nearly_all_words():
    choices = listings._choices([5, 6, 7, 8], 80)
    assert all(len(places) >= small for _, small, _, all_places in choices for places in all_places)
