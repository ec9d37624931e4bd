"""Sampled SentencePiece segmentations without replacement, and exact decoding.

A text's segmentations form a lattice that splits at spaces.  Samples are the leaves with the highest
Gumbel-perturbed log-probabilities, found best first: a walk down the lattice draws a leaf, and each
node it passes leaves behind the perturbed maximum of what it didn't take.  The next sample starts from
the best of these.  All draws come from the row's key, so reruns and retried tasks agree.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.bytescan import mix, text_slices
from tessera.llm.tables import read_table
from tessera.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SAMPLES = 2
SPACE = 0x2581
#: Stands for the space sign where a text itself has it.
_LITERAL_SPACE = 0x110001
#: A branch whose share is below e to this power can't win a draw of double precision.
_NEGLIGIBLE = -37.0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)
_MASK = (1 << 64) - 1
_BYTE_COST = -14.0
_SLICE = 1 << 20


@dataclass
class Pieces:
    """A vocabulary as sorted hashes of piece beginnings by length in code points, plus the bytes of each id.

    ``whole`` has the id of each beginning that is a piece itself, else -1.
    """

    begins: list[np.ndarray]
    whole: list[np.ndarray]
    cost: np.ndarray
    byte_ids: np.ndarray
    data: np.ndarray
    start: np.ndarray


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model on the driver; executors get the tables, not the file.

    Merge-order models have no probabilities: their pieces get Zipf's law over their order.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    count = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(count)])
    normal = [i for i in range(count) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if np.all(scores == np.round(scores)):
        rank = np.empty(count)
        rank[np.argsort(-scores, kind="stable")] = np.arange(count)
        scores = -np.log(rank + 10.0)
        scores -= np.log(np.exp(scores[normal]).sum())
    byte_ids = np.zeros(256, dtype=np.int32)
    decoded = [b""] * count
    begins: dict[int, dict[int, int]] = {}
    for i in range(count):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            byte_ids[value], decoded[i] = i, bytes([value])
    for i in normal:
        piece, h = model.id_to_piece(i), 0
        if "▁" in piece.lstrip("▁") or piece.startswith("▁▁"):
            continue  # can't occur between spaces
        decoded[i] = piece.replace("▁", " ").encode()
        for k, c in enumerate(piece):
            h = (h * int(_BASE) + ord(c) + 1) & _MASK
            begins.setdefault(k + 1, {}).setdefault(h, -1)
        begins[len(piece)][h] = i
    listed = [sorted(begins[n].items()) for n in sorted(begins)]
    lengths = np.array([len(d) for d in decoded])
    return Pieces([np.array([h for h, _ in rows], dtype=np.uint64) for rows in listed],
                  [np.array([i for _, i in rows], dtype=np.int32) for rows in listed], scores, byte_ids,
                  np.frombuffer(b"".join(decoded), dtype=np.uint8), np.concatenate([[0], np.cumsum(lengths)]))


class Index:
    """Finds values in a sorted array; a table of hashed bits turns most others away at once."""

    def __init__(self, listed: np.ndarray):
        self.listed, self.bits = listed, np.zeros(1 << 18, dtype=bool)
        self.bits[listed * _SPREAD >> np.uint64(46)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which values are listed, and where."""
        maybe = np.flatnonzero(self.bits[values * _SPREAD >> np.uint64(46)])
        at = np.minimum(np.searchsorted(self.listed, values[maybe]), len(self.listed) - 1)
        real = self.listed[at] == values[maybe]
        return maybe[real], at[real]


class Lattice:
    """The lattices of many words at once, with the probability of each arc given its node.

    A word of n code points has nodes 0 to n.  A node's arcs lie together, the likeliest first, with
    their running sum in ``upto``.  A code point that no piece covers becomes its bytes.
    """

    def __init__(self, points: np.ndarray, lengths: np.ndarray, vocabulary: Pieces, begins: list[Index]):
        self.node = np.cumsum(lengths + 1) - (lengths + 1)
        nodes = int((lengths + 1).sum())
        word = np.repeat(np.arange(len(lengths)), lengths)
        source = np.arange(len(points)) + word
        left = np.zeros(nodes, dtype=np.int64)
        left[source] = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(points))
        coded, found = points.astype(np.uint64) + np.uint64(1), []
        covered = np.zeros(len(points), dtype=bool)
        # Beginnings of pieces that are still possible: where they start, how far their word goes on, and their hash.
        alive, room, h = np.arange(len(points)), left[source], np.zeros(len(points), dtype=np.uint64)
        for n, ids in enumerate(vocabulary.whole):
            fits = np.flatnonzero(room > n)
            alive, room, h = alive[fits], room[fits], h[fits] * _BASE
            h += coded[alive + n]
            hit, at = begins[n].find(h)
            alive, room, h, piece = alive[hit], room[hit], h[hit], ids[at]
            real = piece >= 0
            whole = alive[real]
            found.append((source[whole], np.full(len(whole), n + 1), piece[real]))
            if n == 0:
                covered[whole] = True
        bare = np.flatnonzero(~covered)
        real = np.where(points[bare] == _LITERAL_SPACE, SPACE, points[bare])
        found.append((source[bare], np.ones(len(bare), dtype=np.int64), (-1 - real).astype(np.int32)))
        tail, step, piece = (np.concatenate(x) for x in zip(*found))
        width = 1 + (-1 - piece > 0x7F) + (-1 - piece > 0x7FF) + (-1 - piece > 0xFFFF)
        cost = np.where(piece >= 0, vocabulary.cost[np.maximum(piece, 0)], _BYTE_COST * width)
        rest = np.zeros(nodes)  # log-mass of all ways from a node to the end of its word
        # Stable sorts are quick here: arcs come in few ascending runs, then nearly in order, and most words are short.
        order = np.argsort(tail, kind="stable")
        tail, head, piece, cost = tail[order], (tail + step)[order], piece[order], cost[order]
        ahead = left[tail]
        order = np.argsort(ahead.astype(np.uint16) if ahead.max(initial=0) < 1 << 16 else ahead, kind="stable")
        source, target, price = tail[order], head[order], cost[order]
        edges = np.flatnonzero(np.diff(ahead[order], prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            ways = price[a:b] + rest[target[a:b]]
            opens = np.flatnonzero(np.diff(source[a:b], prepend=-1))
            top = np.maximum.reduceat(ways, opens)
            sizes = np.diff(np.append(opens, b - a))
            rest[source[a + opens]] = top + np.log(np.add.reduceat(np.exp(ways - np.repeat(top, sizes)), opens))
        log_share = np.minimum(cost + rest[head] - rest[tail], 0.0)
        share = np.exp(log_share)
        order = np.argsort(tail + (1 - share) * 0.999, kind="stable")
        self.tail, self.head, self.piece = tail[order], head[order], piece[order]
        self.share, self.log_share = share[order], log_share[order]
        opens = np.flatnonzero(np.diff(self.tail, prepend=-1))
        sizes = np.diff(np.append(opens, len(tail)))
        run = np.cumsum(self.share)
        self.upto = run - np.repeat(run[opens] - self.share[opens], sizes)
        self.upto[opens + sizes - 1] = 1.0
        self.first = np.zeros(nodes, dtype=np.int64)
        self.first[self.tail[opens]] = opens
        self.end = left == 0

    def draw(self, nodes: np.ndarray, chance: np.ndarray) -> np.ndarray:
        arcs = self.first[nodes]
        over = np.flatnonzero(chance > self.upto[arcs])
        while len(over):
            arcs[over] += 1
            over = over[chance[over] > self.upto[arcs[over]]]
        return arcs


def _chance(keys: np.ndarray) -> np.ndarray:
    return ((mix(keys) >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _walk(lattice: Lattice, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw a way to the end for every word from its node: all arcs in order, and arcs per word."""
    at, now, steps = np.arange(len(nodes)), nodes, []
    going = ~lattice.end[now]
    at, now = at[going], now[going]
    count = np.zeros(len(nodes), dtype=np.int64)
    while len(at):
        arcs = lattice.draw(now, _chance(keys[at] + np.uint64(len(steps) * int(_BASE) & _MASK)))
        steps.append((at, arcs))
        count[at] += 1
        now = lattice.head[arcs]
        going = ~lattice.end[now]
        at, now = at[going], now[going]
    first = np.cumsum(count) - count
    out = np.zeros(int(count.sum()), dtype=np.int64)
    for k, (rows, arcs) in enumerate(steps):
        out[first[rows] + k] = arcs
    return out, count


def _gumbel_below(mass: np.ndarray, bound: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The perturbed maximum of branches with this log-mass, given that it is below ``bound``."""
    with np.errstate(divide="ignore", over="ignore"):
        return mass - np.log(np.exp(mass - bound) - np.log(_chance(keys)))


def _segment(lattice: Lattice, words: np.ndarray, first: np.ndarray, seeds: np.ndarray, samples: int):
    """Yield for each sample: rows, arcs in order, arcs per row, log-probabilities and perturbed ones."""
    rows = len(seeds)
    count = np.diff(first)
    owner = np.repeat(np.arange(rows), count)
    place = np.arange(len(words)) - first[owner]
    starts = lattice.node[words]
    salt = mix(seeds ^ np.uint64(0xA5A5A5A5))
    bound = -np.log(-np.log(_chance(salt)))
    active, base = np.arange(rows), np.zeros(rows)
    head: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * rows
    at_word, at_node = np.zeros(rows, dtype=np.int64), np.full(rows, -1)
    pool: list[list] = [[] for _ in range(rows)]
    for sample in range(samples + 1):
        if not len(active):
            return
        key = mix(seeds + np.uint64((sample + 1) * int(_BASE) & _MASK))
        if sample == samples:
            yield active, None, None, None, bound
            return
        chosen = np.zeros(rows, dtype=bool)
        chosen[active] = True
        use = chosen[owner] & (place >= at_word[owner])
        node = starts[use].copy()
        resumed = (place[use] == at_word[owner[use]]) & (at_node[owner[use]] >= 0)
        node[resumed] = at_node[owner[use][resumed]]
        arcs, per_word = _walk(lattice, node, mix(key[owner[use]] ^ mix(place[use].astype(np.uint64))))
        per_row = np.bincount(owner[use], per_word, rows).astype(np.int64)
        begin = np.concatenate([[0], np.cumsum(per_row)])
        logs = lattice.log_share[arcs]
        run = np.concatenate([[0.0], np.cumsum(logs)])
        log_p = base + run[begin[1:]] - run[begin[:-1]]
        # What each passed node didn't take competes for the next samples; a walk's share only falls, so few nodes count.
        near = np.clip(np.searchsorted(-run, base - run[begin[:-1]] - _NEGLIGIBLE), begin[:-1], begin[1:]) - begin[:-1]
        mine = np.repeat(np.arange(rows), near)
        others = np.arange(len(mine)) + np.repeat(begin[:-1] - (np.cumsum(near) - near), near)
        split = lattice.share[arcs[others]] < 1 - 1e-12
        mine, others = mine[split], others[split]
        sofar = run[others] - run[begin[mine]] + base[mine]
        word_of = place[use][np.searchsorted(np.cumsum(per_word), others, side="right")]
        mass = sofar + np.log1p(-lattice.share[arcs[others]])
        values = _gumbel_below(mass, bound[mine], mix(key[mine] + others.astype(np.uint64) - begin[mine].astype(np.uint64)) ^ np.uint64(77))
        full = [np.concatenate([head[r], arcs[begin[r]:begin[r + 1]]]) if len(head[r]) else arcs[begin[r]:begin[r + 1]] for r in active]
        yield active, full, log_p[active], bound[active], None
        # Later samples and the bound on them need no more than the best few of each walk.
        cuts = np.searchsorted(mine, np.arange(rows + 1))
        going = []
        for path, r in zip(full, active):
            for i in cuts[r] + np.argsort(-values[cuts[r]:cuts[r + 1]], kind="stable")[:samples - sample]:
                step = others[i]
                pool[r].append((values[i], path, int(step - begin[r]) + len(head[r]), int(word_of[i]), sofar[i], (int(arcs[step]),)))
            if not pool[r]:
                bound[r] = -np.inf
                continue
            best = max(range(len(pool[r])), key=lambda i: pool[r][i][0])
            value, path, step, word, before, taken = pool[r].pop(best)
            bound[r] = value
            going.append(r)
            if sample + 1 == samples:
                continue
            node = int(lattice.tail[taken[0]])
            a = b = int(lattice.first[node])
            while b < len(lattice.tail) and lattice.tail[b] == node:
                b += 1
            open_arcs = [i for i in range(a, b) if i not in taken]
            shares = lattice.share[open_arcs]
            pick = open_arcs[min(int(np.searchsorted(np.cumsum(shares) / shares.sum(), _chance(key[r:r + 1] ^ np.uint64(991))[0])), len(open_arcs) - 1)]
            left = shares.sum() - lattice.share[pick]
            if len(open_arcs) > 1 and left > 0:
                pool[r].append((_gumbel_below(np.array([before + np.log(left)]), bound[r:r + 1], key[r:r + 1] ^ np.uint64(1993))[0],
                                path, step, word, before, (*taken, pick)))
            head[r] = np.append(path[:step], pick)
            base[r] = before + np.log(lattice.share[pick])
            at_word[r], at_node[r] = word, lattice.head[pick]
        active = np.array(going, dtype=np.int64)


def _words(data: np.ndarray, offsets: np.ndarray):
    """Cut texts at single spaces; returns unique words as code points, and the words of each text."""
    gap = data == 0x20
    edge = np.concatenate([np.flatnonzero(gap), offsets[1:]])
    text = np.concatenate([np.searchsorted(offsets, np.flatnonzero(gap), side="right") - 1, np.arange(len(offsets) - 1)])
    order = np.lexsort((edge, text))
    ends, text = edge[order], text[order]
    first = np.searchsorted(text, np.arange(len(offsets)))
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1] + 1
    starts[first[:-1]] = offsets[:-1]
    lengths = ends - starts
    begin = np.cumsum(lengths) - lengths
    inner = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
    powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, _BASE, dtype=np.uint64))
    coded = (data[inner + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)) * powers[inner]
    run = np.concatenate([np.zeros(1, np.uint64), np.cumsum(coded, dtype=np.uint64)])
    hashes = mix(run[begin + lengths] - run[begin]) + lengths.astype(np.uint64)
    _, where, words = np.unique(hashes, return_index=True, return_inverse=True)
    size = lengths[where]
    take = np.repeat(starts[where] - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))
    picked = data[take]
    points = np.frombuffer(picked.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    lead = np.concatenate([[0], np.cumsum((picked & 0xC0) != 0x80)])
    upto = np.cumsum(size)
    chars = lead[upto] - lead[upto - size]
    points[points == SPACE] = _LITERAL_SPACE
    full = np.full(len(points) + len(size), SPACE, dtype=np.int64)
    keep = np.ones(len(full), dtype=bool)
    keep[np.cumsum(chars + 1) - (chars + 1)] = False
    full[keep] = points
    return full, chars + 1, words, first


def _ids(codes: np.ndarray, vocabulary: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids, and how many each code has: a negative one is a code point that becomes byte pieces."""
    size = np.ones(len(codes), dtype=np.int64)
    bare = np.flatnonzero(codes < 0)
    spelled = [list(chr(-1 - c).encode()) for c in codes[bare]]
    size[bare] = [len(b) for b in spelled]
    out = np.repeat(codes, size)
    begin = np.cumsum(size) - size
    for at, letters in zip(begin[bare], spelled):
        out[at:at + len(letters)] = vocabulary.byte_ids[letters]
    return out, size


def _texts(ids: np.ndarray, edges: np.ndarray, vocabulary: Pieces) -> list[bytes]:
    """The texts of segmentations that lie between ``edges``: the bytes of their pieces without the space put in front."""
    size = vocabulary.start[ids + 1] - vocabulary.start[ids]
    upto = np.concatenate([[0], np.cumsum(size)])
    data = vocabulary.data[np.repeat(vocabulary.start[ids] - upto[:-1], size) + np.arange(upto[-1])]
    return [data[a + 1:b].tobytes() for a, b in zip(upto[edges[:-1]], upto[edges[1:]])]


def decode(ids: np.ndarray, vocabulary: Pieces) -> bytes:
    """The text of one segmentation."""
    return _texts(ids, np.array([0, len(ids)]), vocabulary)[0]


def _encoder(vocabulary: Pieces, samples: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins = [Index(k) for k in vocabulary.begins]
        for batch in batches:
            seeds = batch.column(batch.num_columns - 2).to_numpy().view(np.uint64)
            for row, data, offsets in text_slices(batch.column(batch.num_columns - 1), _SLICE):
                points, lengths, words, first = _words(data, offsets)
                lattice = Lattice(points, lengths, vocabulary, begins)
                made, limit = [], np.full(len(offsets) - 1, -np.inf)
                for active, paths, log_p, value, last in _segment(lattice, words, first, seeds[row:row + len(offsets) - 1], samples):
                    if paths is None:
                        limit[active] = last[active]
                        break
                    ids, size = _ids(lattice.piece[np.concatenate(paths)], vocabulary)
                    made.append((active, ids, np.concatenate([[0], np.cumsum(size)])[np.cumsum([0, *map(len, paths)])], log_p))
                for number, (active, ids, edges, log_p) in enumerate(made):
                    with np.errstate(over="ignore"):
                        inclusion = -np.expm1(-np.exp(log_p - limit[active]))
                    exact = [text == data[offsets[r]:offsets[r + 1]].tobytes() for r, text in zip(active, _texts(ids, edges, vocabulary))]
                    flat = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids.astype(np.int32)))
                    rows = pa.array(active + row)
                    yield pa.RecordBatch.from_arrays(
                        [*(c.take(rows) for c in batch.columns[:-2]), pa.array(np.full(len(active), number + 1, np.int32)), flat,
                         pa.array(log_p), pa.array(inclusion), pa.array(exact, pa.bool_())],
                        names=[*batch.schema.names[:-2], "sample", "pieces", "log_probability", "inclusion", "restored"])
    return run


def sample_segmentations(docs: DataFrame, carry: list[str], model_path: str, samples: int = SAMPLES, seed: int = 1) -> DataFrame:
    """Emit up to ``samples`` distinct segmentations of each whole text, most favoured first.

    Takes ``doc_id`` and ``text``.  Returns the columns in ``carry``, ``sample`` (from 1), ``pieces`` (ids),
    ``log_probability`` of the segmentation, ``inclusion`` (the chance to be among the samples, for
    weighting) and ``restored``: whether the pieces decode to exactly the text.  Draws depend on ``seed``,
    doc_id and text.  A text with fewer segmentations has fewer rows; NULL and empty texts have the one
    of the empty text.
    """
    ship_package(docs.sparkSession)
    kept = [F.col(f"`{c}`") for c in carry]
    fields = [("sample", T.IntegerType()), ("pieces", T.ArrayType(T.IntegerType())), ("log_probability", T.DoubleType()),
              ("inclusion", T.DoubleType()), ("restored", T.BooleanType())]
    schema = T.StructType([*docs.select(*kept).schema.fields, *(T.StructField(n, t) for n, t in fields)])
    return docs.select(*kept, F.xxhash64(F.lit(seed), "doc_id", "text").alias("_seed"), F.col("text").alias("_text")) \
        .mapInArrow(_encoder(load_pieces(model_path), samples), schema)


def document_segmentations(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Two sampled segmentations of every row of the ``documents`` table."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return sample_segmentations(read_table(spark, folder, "documents"), ["doc_id"], path)
