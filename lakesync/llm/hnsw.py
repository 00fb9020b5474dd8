"""A hierarchical navigable small-world graph in numpy, built and searched for many vectors at a time."""

from __future__ import annotations

import io

import numpy as np

DEGREE = 16
BUILD_BEAM = 32
#: Vectors inserted or searched for at a time.  Those inserted together are compared with one another exactly.
BATCH = 1024
#: The nearest candidates among which a node's neighbours are chosen.
CANDIDATES = 48
STEP = 4
INCOMING = 32


class Layer:
    """The nodes of one layer and their neighbours, as numbers of the whole index; -1 where there is none."""

    def __init__(self, n: int, degree: int):
        self.near = np.full((n, degree), -1, np.int32)


class Hnsw:
    """Cosine search over unit vectors.  Each layer holds a sixteenth of the one below it."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, seed: int = 5):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        n = len(vectors)
        rng = np.random.default_rng(seed)
        height = np.floor(-np.log(rng.random(n)) / np.log(degree)).astype(int) if n else np.zeros(0, int)
        self.layers: list[Layer] = []
        above = np.zeros(0, np.int64)
        for level in range(height.max(initial=0), -1, -1):
            here = np.flatnonzero(height >= level)
            new = np.setdiff1d(here, above)
            self.entry = self.entry if self.layers else int(here[0]) if n else -1
            layer = Layer(n, degree * (2 if level == 0 else 1))
            self._fill(layer, above, new)
            self.layers.append(layer)
            above = here

    def _fill(self, layer: Layer, above: np.ndarray, new: np.ndarray) -> None:
        """Insert the layer's nodes, those of the layer above first, in batches no larger than what is there."""
        order = np.concatenate([above, new])
        done = 0
        while done < len(order):
            batch = order[done:done + max(32, min(BATCH, done))]
            own = self.vectors[batch]
            mutual = own @ own.T
            np.fill_diagonal(mutual, -2)
            ids, sims = np.broadcast_to(batch, mutual.shape), mutual
            if mutual.shape[1] > BUILD_BEAM:
                top = np.argpartition(-mutual, BUILD_BEAM, 1)[:, :BUILD_BEAM]
                ids, sims = batch[top], np.take_along_axis(mutual, top, 1)
            if done:
                start = self._descend(own) if self.layers else np.full(len(batch), order[0])
                start = np.where(np.isin(start, order[:done]), start, order[0])
                found, found_sims = self._beam(layer, own, start, BUILD_BEAM)
                ids, sims = np.concatenate([ids, found], 1), np.concatenate([sims, found_sims], 1)
            ids = np.where(sims > -2, ids, -1)
            layer.near[batch] = self._choose(own, ids, sims, layer.near.shape[1])
            self._link_back(layer, batch)
            done += len(batch)

    def _choose(self, own: np.ndarray, ids: np.ndarray, sims: np.ndarray, degree: int) -> np.ndarray:
        """Neighbours in different directions first: those closer to the node than to any one chosen before."""
        order = np.argsort(-sims, 1, kind="stable")[:, :CANDIDATES]
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        among = self.vectors[ids]
        among = np.ascontiguousarray((among @ among.transpose(0, 2, 1)).transpose(1, 2, 0))
        closest = np.full(ids.shape[::-1], -2, np.float32)
        chosen = np.zeros(ids.shape, bool)
        count = np.zeros(len(ids), np.int64)
        for k in range(ids.shape[1]):
            take = (ids[:, k] >= 0) & (sims[:, k] > closest[k]) & (count < degree)
            chosen[:, k] = take
            count += take
            np.maximum(closest[k + 1:], np.where(take, among[k, k + 1:], -2), out=closest[k + 1:])
        rank = np.argsort(np.where(ids < 0, 2, np.where(chosen, 0, 1)), 1, kind="stable")[:, :degree]
        out = np.full((len(ids), degree), -1, np.int32)
        out[:, :rank.shape[1]] = np.take_along_axis(ids, rank, 1)
        return out

    def _link_back(self, layer: Layer, batch: np.ndarray) -> None:
        """Let the chosen neighbours know the new nodes, and choose anew where they have too many."""
        to = layer.near[batch]
        source = np.repeat(batch, to.shape[1])[to.ravel() >= 0]
        to = to.ravel()[to.ravel() >= 0]
        sims = np.einsum("ij,ij->i", self.vectors[source], self.vectors[to])
        order = np.lexsort((-sims, to))
        source, to = source[order], to[order]
        nodes, first, count = np.unique(to, return_index=True, return_counts=True)
        nth = np.arange(len(to)) - np.repeat(first, count)
        keep = nth < INCOMING
        ids = np.full((len(nodes), layer.near.shape[1] + INCOMING), -1, np.int64)
        ids[:, :layer.near.shape[1]] = layer.near[nodes]
        ids[np.repeat(np.arange(len(nodes)), count)[keep], layer.near.shape[1] + nth[keep]] = source[keep]
        ids.sort(1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        own = self.vectors[nodes]
        sims = np.einsum("ikj,ij->ik", self.vectors[ids], own)
        sims[ids < 0] = -2
        layer.near[nodes] = self._choose(own, ids, sims, layer.near.shape[1])

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        start = np.full(len(queries), self.entry)
        for layer in self.layers:
            start = self._beam(layer, queries, start, 4)[0][:, 0]
        return start

    def _beam(self, layer: Layer, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best nodes found for every query and their cosines, best first, walking all queries in step."""
        n = len(queries)
        seen = np.zeros((n, len(self.vectors)), bool)
        rows = np.arange(n)
        seen[rows, start] = True
        ids = np.full((n, beam), -1, np.int64)
        sims = np.full((n, beam), -2, np.float32)
        ids[:, 0], sims[:, 0] = start, np.einsum("ij,ij->i", queries, self.vectors[start])
        open_ = ids >= 0
        active = rows
        while len(active):
            turn = np.argsort(~open_[active], 1, kind="stable")[:, :STEP]
            picked = np.take_along_axis(open_[active], turn, 1)
            origin = np.where(picked, np.take_along_axis(ids[active], turn, 1), -1)
            open_[active[:, None], turn] = False
            near = layer.near[origin].astype(np.int64)
            near[origin < 0] = -1
            near = np.sort(near.reshape(len(active), -1), 1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[active[:, None], near] & (near >= 0)] = -1
            row, col = np.nonzero(near >= 0)
            seen[active[row], near[row, col]] = True
            new = np.full(near.shape, -2, np.float32)
            new[row, col] = np.einsum("ij,ij->i", self.vectors[near[row, col]], queries[active[row]])
            all_ids = np.concatenate([ids[active], near], 1)
            all_sims = np.concatenate([sims[active], new], 1)
            all_open = np.concatenate([open_[active], near >= 0], 1)
            best = np.argsort(-all_sims, 1, kind="stable")[:, :beam]
            ids[active] = np.take_along_axis(all_ids, best, 1)
            sims[active] = np.take_along_axis(all_sims, best, 1)
            open_[active] = np.take_along_axis(all_open, best, 1)
            active = active[open_[active].any(1)]
        return ids, sims

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``beam`` nodes near each query, best first; -1 fills up."""
        beam = min(beam, len(self.vectors))
        found = []
        for at in range(0, len(queries), BATCH):
            part = np.ascontiguousarray(queries[at:at + BATCH], np.float32)
            start = np.full(len(part), self.entry)
            for layer in self.layers[:-1]:
                start = self._beam(layer, part, start, min(4, beam))[0][:, 0]
            found.append(self._beam(self.layers[-1], part, start, beam))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros((0, 1), int), np.zeros((0, 1)))

    def beam_for(self, cosine: float, recall: float, sample: int = 256, seed: int = 11) -> int:
        """The beam that passes the audit, doubled until it does.

        The audit searches for known nodes from probes at exactly the wanted
        cosine to them; the share found is the recall at the hardest distance.
        A beam full of nodes at least that near passes too: the caller sees
        that it is full and must look for the rest.
        """
        rng = np.random.default_rng(seed)
        nodes = rng.choice(len(self.vectors), min(sample, len(self.vectors)), replace=False)
        target = self.vectors[nodes]
        away = rng.normal(size=target.shape)
        away -= (away * target).sum(1, keepdims=True) * target
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        probes = cosine * target + np.sqrt(1 - cosine * cosine) * away
        beam = 32
        while beam < len(self.vectors):
            found, sims = self.search(probes, beam)
            hit = (found == nodes[:, None]).any(1) | (sims[:, -1] >= cosine)
            if hit.mean() >= recall:
                return beam
            beam *= 2
        return len(self.vectors)

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, vectors=self.vectors, entry=self.entry, **{f"l{i}": x.near for i, x in enumerate(self.layers)})
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> Hnsw:
        kept = np.load(io.BytesIO(data))
        index = cls.__new__(cls)
        index.vectors, index.entry, index.layers = kept["vectors"], int(kept["entry"]), []
        for i in range(len(kept.files) - 2):
            layer = Layer(0, 0)
            layer.near = kept[f"l{i}"]
            index.layers.append(layer)
        return index
