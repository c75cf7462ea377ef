"""Languages, manifests and token alignment against brute-force versions and held-out accuracy.

All rows are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagstream.llm import alignment, languages, manifest
from tagstream.llm.tokenizing import vocabulary_file

SPEECH = {
    "en": "the wind came from the north and we could not see where our road went that night",
    "de": "der wind kam aus dem norden und wir konnten nicht sehen wohin unsere straße ging",
    "fa": "باد از شمال آمد و ما نمی‌توانستیم ببینیم که راه ما آن شب به کجا می‌رفت",
    "el": "ο άνεμος ήρθε από τον βορρά και δεν βλέπαμε πού πήγαινε ο δρόμος μας εκείνη τη νύχτα"}


def speech(chance: random.Random, name: str) -> str:
    return " ".join(chance.choices(SPEECH[name].split(), k=chance.randint(8, 60)))


def test_languages_of_texts_never_learned_from(spark):
    chance = random.Random(1)
    schema = "text string, lang string, language int"
    labelled = spark.createDataFrame(
        [(speech(chance, name), name, 1) for name in SPEECH for _ in range(60)]
        + [(None, "en", 1), ("1 2 3", "en", 1), ("no label", None, 1)], schema)
    learned = languages.learn(labelled, examples=40)
    assert set(learned.names) == set(SPEECH) and len(learned.names) > len(SPEECH)
    odd = [(None, "und", 0), ("", "und", 0), ("42 ½ !", "und", 0)]
    rows = [(speech(chance, name), name, 2) for name in SPEECH for _ in range(50)] + odd
    rows.append(("Ветер пришёл с севера", "far", 3))
    rows.append((f"{SPEECH['en']} " * 30_000, "en", 4))  # longer than what is counted at once
    docs = spark.createDataFrame(rows, schema)
    found = languages.identify(docs, learned).toDF("text", "lang", "language", "found").collect()
    assert len(found) == len(rows)
    for row in found:
        assert 0 <= row.found.score <= 1
        assert row.found.far if row.lang in ("far", "und") else row.found.name == row.lang
        assert (row.found.name == "und") == (row.lang == "und")
    nothing = languages.learn(labelled.limit(0))
    assert {row.language.name for row in languages.identify(docs.drop("language"), nothing).collect()
            } == {"und"}
    assert languages.identify(docs.limit(0), learned).count() == 0


def test_clusters_part_unlike_texts():
    vectors = np.eye(3)[[0, 0, 1, 1, 2, 2]]
    own = languages.cluster(vectors, 3)
    assert len(set(own)) == 3 and (own[::2] == own[1::2]).all()


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def climbed(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """The root over ``nodes``, and each one's siblings with their side."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for i, pair in enumerate(pairs):
            for side, own in enumerate(below[2 * i:2 * i + 2]):
                for leaf in own:
                    paths[leaf].append((side, pair[1 - side] if len(pair) > 1 else None))
        below = [sum(below[i:i + 2], []) for i in range(0, len(below), 2)]
        nodes = [digest(*pair) for pair in pairs]
    return nodes[0], paths


@pytest.mark.parametrize("broadcast", [manifest.BROADCAST_BYTES, 0])
def test_manifest_matches_trees_built_in_memory(spark, monkeypatch, broadcast):
    monkeypatch.setattr(manifest, "BROADCAST_BYTES", broadcast)
    chance = random.Random(2)
    trees = {None: 3, "": 1, "a": 600, "ä": 5, "b": 256, "z": 0}
    rows = [(i, name, chance.choice(["x", "", None, "é"]), 7) for i, name in enumerate(
        name for name, n in trees.items() for _ in range(n))]
    chance.shuffle(rows)
    docs = spark.createDataFrame(rows, "key long, kind string, text string, place int")
    leaf = manifest.leaf_digest(F.col("key"), F.col("text"))
    found = manifest.manifest(docs.withColumn("steps", leaf), "kind", "key", "steps").collect()

    leaves, tops, paths = {}, {}, {}
    for name in sorted({row[1] for row in rows}, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(row[0] for row in rows if row[1] == name)
        for key, _, text, _ in rows:
            leaves[key] = digest(f"{len(str(key))}:{key}",
                                 "-" if text is None else f"{len(text.encode())}:{text}")
        tops[name], steps = climbed([leaves[key] for key in own])
        paths.update(zip(own, steps))
    root, steps = climbed(list(tops.values()))
    above = dict(zip(tops, steps))
    assert len(found) == len(rows)
    for row in found:
        assert (row.steps.hex(), row.proof.subroot.hex(), row.proof.root.hex(), row.place) == (
            leaves[row.key], tops[row.kind], root, 7)
        want = paths[row.key] + above[row.kind]
        assert [own.hex() for own in manifest.siblings(row.proof.steps)] == [x for _, x in want if x]
        assert manifest.fold(row.steps, row.proof.steps).hex() == root
        assert manifest.fold(bytes(32), row.proof.steps).hex() != root


def test_manifest_of_odd_rows(spark):
    schema = "key long, kind string, leaf binary"
    rows = [(None, None, b"a" * 32), (None, None, b"a" * 32), (1, None, b"b" * 32), (1, None, b"c" * 32)]
    docs = spark.createDataFrame(rows, schema)
    found = manifest.manifest(docs, "kind", "key", "leaf").collect()
    assert len(found) == 4 and len({row.proof.root for row in found}) == 1
    assert all(manifest.fold(row.leaf, row.proof.steps) == row.proof.root for row in found)
    assert manifest.manifest(docs.limit(0), "kind", "key", "leaf").count() == 0
    alone = manifest.manifest(docs.limit(1), "kind", "key", "leaf").first()
    assert alone.proof.root == alone.proof.subroot == alone.leaf and not alone.proof.steps


class Plain:
    """Alignment of whole texts by comparing all tokens' byte ranges."""

    def __init__(self, aligner: alignment.Aligner):
        self.first = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=vocabulary_file("piece_bpe_32k.model"))
        self.pieces = aligner.a_pieces, aligner.b_pieces

    def __call__(self, text: str | None):
        ids = (self.first.encode(f" {text}", add_special_tokens=False).ids,
               self.second.encode(text)) if text else ([], [])
        ranges = []
        for own, pieces in zip(ids, self.pieces):
            parts, end = [pieces[i] for i in own], 0
            if not text or b"".join(parts) != f" {text}".encode():
                return 0, 0, "", []
            ranges.append([(i, end, end := end + len(part)) for i, part in zip(own, parts)])
        a, b = ranges
        links = sorted((x, y) for x, start, end in a for y, low, high in b if start < high and low < end)
        groups, begin = [], 0
        for cut in sorted({end for *_, end in a} & {end for *_, end in b}):
            groups.append("|".join(",".join(str(i) for i, _, end in own if begin < end <= cut)
                                   for own in ranges))
            begin = cut
        return len(a), len(b), ";".join(groups), links


def test_alignment_matches_byte_ranges(spark):
    own = alignment.Aligner(vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
    plain = Plain(own)
    chance = random.Random(3)
    pieces = [*"ab C'sd\n\t\r .,!1²é́ςİ😀中\x1bß\x0b", "the", "   ", "<s>", "<0x0A>", "\xa0", "▁", "ing ",
              ";\r", "<|endoftext|>", "straße", "\n  "]
    texts = ["".join(chance.choices(pieces, k=chance.randint(1, 25))) for _ in range(3000)]
    for text in texts:
        parts = next(own.parts([text]))
        links = sorted(divmod(x, len(own.b_pieces)) for part in parts
                       for x in memoryview(part.links).cast("q"))
        assert (sum(part.n_a for part in parts), sum(part.n_b for part in parts),
                ";".join(part.groups for part in parts), links) == plain(text)

    rows = [(i % 250, text) for i, text in enumerate([*texts[:300], None, "", "a▁b", texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    paths = vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")
    wanted = [(i, *plain(text)) for i, text in rows]
    counts = Counter(pair for *_, links in wanted for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    assert Counter(map(tuple, alignment.alignments(docs, *paths).collect())) == Counter(
        (i, n_a, n_b, groups.count("|"), len(links), sum(counts[x] == best[x[0]] for x in links),
         sum(counts[x] for x in links), groups and digest(groups))
        for i, n_a, n_b, groups, links in wanted)
    assert alignment.alignments(docs.limit(0), *paths).count() == 0
