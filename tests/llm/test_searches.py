"""Searches and bounds against versions that try every case."""

import random

import numpy as np

from logpulse.llm import fingerprints, packing, toxicity


def test_chunks_end_where_a_rolling_hash_says():
    pick = random.Random(1)
    for size in [0, 1, 7, 8, 33, 128, 129, 5000, 20_000]:
        for content in (pick.randbytes(size), bytes(size), bytes(pick.choices(b"abc ", k=size))):
            ends, start, rolling = [], 0, 0
            for end, byte in enumerate(content, 1):
                rolling = (2 * rolling + int(fingerprints._GEAR[byte])) % 2**32
                length = end - start
                zeros = fingerprints.STRICT_BITS if length <= fingerprints.USUAL else fingerprints.LOOSE_BITS
                if length >= fingerprints.SHORTEST and rolling < 2 ** (32 - zeros) or length == fingerprints.LONGEST or end == size:
                    ends.append(end)
                    start = end
            assert fingerprints.chunk_ends(content) == ends


def fewest(lengths, capacity, rooms=()):
    """The fewest bins that hold all lengths, by trying each one in every bin."""
    if not lengths:
        return len(rooms)
    first, *rest = lengths
    tries = [fewest(rest, capacity, (*rooms[:i], room - first, *rooms[i + 1 :])) for i, room in enumerate(rooms) if room >= first]
    return min([*tries, fewest(rest, capacity, (*rooms, capacity - first))])


def test_bins_lie_between_the_bound_and_best_fit():
    pick, met = random.Random(2), 0
    for _ in range(300):
        capacity = pick.choice([10, 20, 32])
        lengths = [pick.randint(1, capacity) for _ in range(pick.randint(1, 7))]
        least, best = packing.fewest_bins(np.array(lengths), capacity), fewest(lengths, capacity)
        assert least <= best <= packing.best_fit_decreasing(np.array(lengths), capacity)[2], lengths
        met += least == best
    assert met > 270


def readings(signs):
    """Every text that ``signs`` may stand for, with what its disguises cost."""
    if not signs:
        return [("", 0.0)]
    sign, found = signs[-1], []
    plain = sign in toxicity.LETTERS
    letters, cost = (sign, 0.0) if plain else (toxicity.DISGUISES.get(sign, ""), toxicity.DISGUISE_COST)
    for text, before in readings(signs[:-1]):
        found += [(text + letter, before + cost) for letter in letters]
        found += [(text, before + cost + toxicity.REPEAT_COST) for letter in letters if text.endswith(letter)]
        if not letters:
            found += [(text, before)] + [(text + " ", before)] * (text[-1:] not in ("", " "))
    return found


def test_restored_words_are_the_likeliest_reading():
    pick, size = random.Random(3), len(toxicity.LETTERS) + 1
    model = np.log(np.random.default_rng(3).uniform(0.001, 1, size**4)).astype(np.float32)
    place = {letter: i for i, letter in enumerate(toxicity.LETTERS, 1)} | {" ": 0}

    def likelihood(reading):
        text, cost = reading
        letters = [0, 0, 0, *(place[c] for c in text + " " * (text[-1:] not in ("", " ")))]
        return sum(float(model[((a * size + b) * size + c) * size + d]) for a, b, c, d in zip(letters, letters[1:], letters[2:], letters[3:])) - cost

    for _ in range(300):
        signs = "".join(pick.choices("abst1|4@0.-", k=pick.randint(1, 7)))
        if not toxicity._RUN.search(signs):  # longer runs are cut to two first
            assert toxicity.restore_words(signs, memoryview(model)) == max(readings(signs), key=likelihood)[0].split(), signs
