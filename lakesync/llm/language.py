"""Language identification by a small bidirectional recurrent network over bytes, trained here with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakesync.llm.words import text_blocks

PAD = 256
HIDDEN = 8
CHUNK = 128
LANES = 4096
UNKNOWN = "und"


class ByteGru:
    """Two gated recurrent layers, one per reading direction, and a softmax over both states at every byte.

    ``table`` holds each byte's input to the gates (update, reset, candidate),
    ``mix`` the recurrent weights, ``bias`` the candidate's recurrent bias.
    The leading axis of each is the direction.
    """

    def __init__(self, labels: list[str], hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        self.weights = {
            "table": rng.normal(0, 0.3, (2, PAD + 1, 3 * hidden)),
            "mix": rng.normal(0, 1 / np.sqrt(hidden), (2, hidden, 3 * hidden)),
            "bias": np.zeros((2, 1, hidden)),
            "out": rng.normal(0, 0.3, (2 * hidden, len(labels))),
            "shift": np.zeros(len(labels)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def states(self, chunks: np.ndarray, keep: bool = False):
        """States (bytes, directions, chunks, hidden) in each direction's reading order; ``keep`` also gives the gates."""
        w, h = self.weights, self.hidden
        length = chunks.shape[1]
        read = np.stack([chunks.T, chunks.T[::-1]], 1)
        states = np.zeros((length + 1, 2, len(chunks), h), np.float32)
        kept = []
        for t in range(length):
            fed = np.stack([w["table"][0][read[t, 0]], w["table"][1][read[t, 1]]])
            back = states[t] @ w["mix"]
            gates = fed[..., :2 * h]
            gates += back[..., :2 * h]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            inner = back[..., 2 * h:] + w["bias"]
            new = np.tanh(fed[..., 2 * h:] + gates[..., h:] * inner)
            states[t + 1] = new + gates[..., :h] * (states[t] - new)
            if keep:
                kept.append((gates, inner, new))
        return (read, states, kept) if keep else states

    def outputs(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both directions' states side by side at every byte, and the class probabilities there."""
        both = np.concatenate([states[1:, 0], states[:0:-1, 1]], -1)
        scores = both @ self.weights["out"] + self.weights["shift"]
        scores -= scores.max(-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(-1, keepdims=True)
        return both, scores

    def gradients(self, chunks: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
        w, h = self.weights, self.hidden
        read, states, kept = self.states(chunks, keep=True)
        both, probs = self.outputs(states)
        probs[:, np.arange(len(chunks)), target] -= 1
        probs *= (chunks.T != PAD)[..., None] / max(1, (chunks != PAD).sum())
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"] = np.einsum("tbi,tbc->ic", both, probs)
        grads["shift"] = probs.sum((0, 1))
        down = probs @ w["out"].T
        down = np.stack([down[..., :h], down[::-1, :, h:]], 1)
        carry = np.zeros_like(states[0])
        for t in range(chunks.shape[1] - 1, -1, -1):
            gates, inner, new = kept[t]
            update, reset = gates[..., :h], gates[..., h:]
            total = carry + down[t]
            d_new = total * (1 - update) * (1 - new * new)
            d_update = total * (states[t] - new) * update * (1 - update)
            d_reset = d_new * inner * reset * (1 - reset)
            fed = np.concatenate([d_update, d_reset, d_new], -1)
            back = np.concatenate([d_update, d_reset, d_new * reset], -1)
            grads["mix"] += states[t].transpose(0, 2, 1) @ back
            grads["bias"] += (d_new * reset).sum(1, keepdims=True)
            for side in (0, 1):
                np.add.at(grads["table"][side], read[t, side], fed[side])
            carry = total * update + back @ w["mix"].transpose(0, 2, 1)
        return grads

    def fit(self, texts: list[bytes], labels: list[str], steps: int = 400, lanes: int = 128, length: int = 32,
            rate: float = 0.02, seed: int = 7) -> ByteGru:
        """Adam over random pieces of the texts, every label equally often."""
        rng = np.random.default_rng(seed)
        by_label = [[t for t, lab in zip(texts, labels) if lab == name and t] for name in self.labels]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            target = rng.integers(0, len(self.labels), lanes)
            chunks = np.full((lanes, length), PAD, np.int64)
            for i, label in enumerate(target):
                text = by_label[label][rng.integers(len(by_label[label]))]
                at = rng.integers(0, max(1, len(text) - length + 1))
                piece = np.frombuffer(text[at:at + length], np.uint8)
                chunks[i, :len(piece)] = piece
            grads = self.gradients(chunks, target)
            norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                g = g / max(1.0, norm)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= (pace * (first[k] / (1 - 0.9 ** step))
                                    / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self

    def positions(self, chunks: np.ndarray) -> np.ndarray:
        """Class probabilities (bytes, classes, chunks) at every byte: ``outputs(states(...))``, laid out for speed."""
        h, (length, lanes) = self.hidden, chunks.T.shape
        scores = np.empty((length, len(self.labels), lanes), np.float32)
        scores[:] = self.weights["shift"][:, None]
        read = np.ascontiguousarray(chunks.T)
        for side in (0, 1):
            table, mix = self.weights["table"][side], self.weights["mix"][side]
            tables = [np.ascontiguousarray(table[:, i * h:(i + 1) * h]) * s for i, s in enumerate((0.5, 0.5, 1))]
            mixes = [np.ascontiguousarray(mix[:, i * h:(i + 1) * h]) * s for i, s in enumerate((0.5, 0.5, 0.5))]
            bias = np.tile(self.weights["bias"][side] * 0.5, (lanes, 1))
            out = np.ascontiguousarray(self.weights["out"][side * h:(side + 1) * h].T)
            state = np.zeros((lanes, h), np.float32)
            update, reset, new, fed = (np.empty_like(state) for _ in range(4))
            for t in range(length) if side == 0 else range(length - 1, -1, -1):
                for gate, i in ((update, 0), (reset, 1)):
                    np.matmul(state, mixes[i], out=gate)
                    gate += np.take(tables[i], read[t], 0, out=fed, mode="clip")
                    np.tanh(gate, out=gate)
                    gate += 1
                np.matmul(state, mixes[2], out=new)
                new += bias
                new *= reset
                new += np.take(tables[2], read[t], 0, out=fed, mode="clip")
                np.tanh(new, out=new)
                state -= new
                state *= update
                state *= 0.5
                state += new
                scores[t] += out @ state.T
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def classify(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Class probabilities of every text, pooled over all of its bytes."""
        sizes = np.diff(offsets)
        counts = -(-sizes // CHUNK)
        owner = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = offsets[owner] + nth * CHUNK
        total = np.zeros((len(sizes), len(self.labels)))
        for at in range(0, len(owner), LANES):
            begin = start[at:at + LANES, None] + np.arange(CHUNK)
            inside = begin < offsets[owner[at:at + LANES] + 1][:, None]
            chunks = np.where(inside, data[np.minimum(begin, len(data) - 1)], PAD)
            probs = self.positions(chunks)
            probs *= inside.T[:, None]
            np.add.at(total, owner[at:at + LANES], probs.sum(0).T)
        return total / np.maximum(1, sizes)[:, None]


def sample_labelled(docs: DataFrame, per_label: int = 300, characters: int = 2000) -> tuple[list[bytes], list[str]]:
    """About ``per_label`` rows of each language, chosen by a hash of the id, and one passage of each.

    This bounds what the driver holds to the number of languages times
    ``per_label * characters``.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    counts = known.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    from_start = F.pmod(F.xxhash64("doc_id", "lang"),
                        F.greatest(F.length("text") - characters, F.lit(0)).cast("long") + 1).cast("int")
    chosen = (known.join(counts, "lang").where((draw * F.col("count")) < per_label)
              .select("doc_id", "lang", F.substring(F.col("text"), from_start + 1, F.lit(characters)).alias("text")))
    rows = sorted(((r["doc_id"], r["lang"], r["text"]) for r in chosen.collect()), key=repr)
    return [r[2].encode() for r in rows], [r[1] for r in rows]


def train(docs: DataFrame, per_label: int = 300) -> ByteGru:
    """Fit the network on a bounded sample of labelled documents (see ``sample_labelled``)."""
    texts, labels = sample_labelled(docs, per_label)
    model = ByteGru(sorted(set(labels)) or [UNKNOWN])
    return model.fit(texts, labels) if texts else model


def identify_language(docs: DataFrame, model: ByteGru) -> DataFrame:
    """Add the language of every whole text to its row, as ``lang_pred`` and ``score`` (0 to 1).

    Every byte is labelled from the states of both reading directions, within
    chunks of 128 bytes, and a text's probabilities are the mean over its
    bytes.  A text that is null or has no letter is ``und`` with score 0.  All
    other columns are kept; existing ones with these two names are replaced.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, scores = [], []
            for _, data, offsets in text_blocks(batch.column("text")):
                probs = model.classify(data, offsets)
                best = probs.argmax(1)
                labels += [model.labels[i] for i in best]
                scores += probs[np.arange(len(best)), best].tolist()
            has = batch.column("lang_pred").to_pylist()
            found = {"lang_pred": pa.array([a if ok else UNKNOWN for a, ok in zip(labels, has)], pa.string()),
                     "score": pa.array([min(1.0, s) if ok else 0.0 for s, ok in zip(scores, has)], pa.float64())}
            yield pa.RecordBatch.from_arrays([found.get(name, column) for name, column in
                                              zip(batch.schema.names, batch.columns)], names=batch.schema.names)

    text = F.col("text").cast("string")
    asked = docs.withColumns({"text": text, "lang_pred": F.coalesce(text.rlike(r"\p{L}"), F.lit(False)),
                              "score": F.lit(0.0)})
    schema = StructType([StructField("lang_pred", StringType()) if f.name == "lang_pred" else
                         StructField(f.name, f.dataType) for f in asked.schema])
    return asked.mapInArrow(predict, schema)
