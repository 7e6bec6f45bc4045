"""Text quality by compression: which of two worlds does a text fit better?

Two zstandard dictionaries are built, from labelled good and from labelled bad
texts.  A text is compressed with each in blocks of ``BLOCK`` bytes; the
difference of both sizes over their sum tells which dictionary knows it
better.  The difference over the whole text, that of its worst block and the
shrinking of its most repetitive block are calibrated to the likelihood that
a reader would call the text good.

Where there is too little labelled text to choose from, less than four
dictionaries' worth, a dictionary is simply its last ``DICTIONARY_BYTES``.
"""

from __future__ import annotations

import numpy as np
import zstandard

from depotflow.llm.calibration import fit_logistic, likelihood

BLOCK = 768
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]


class QualityModel:
    """Fitted on labelled texts; scores any text, an empty one by the overall odds."""

    def __init__(self, texts: list[str | None], good: list[int]):
        blocks = {label: [b for t, g in zip(texts[::2], good[::2]) if g == label for b in _blocks(t) if len(b) > 64]
                  for label in (0, 1)}
        self.dictionaries = [self._dictionary(blocks[label]) for label in (0, 1)]
        self._open()
        self.calibration = fit_logistic(self.features(texts[1::2]), np.array(good[1::2], float))

    @staticmethod
    def _dictionary(blocks: list[bytes]) -> bytes:
        if len(blocks) < 16 or sum(map(len, blocks)) < 4 * DICTIONARY_BYTES:  # too little to choose from
            return b"".join(blocks)[-DICTIONARY_BYTES:]
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()

    def _open(self) -> None:
        self._compressors = []
        for content in self.dictionaries:
            options = {}
            if content:
                options["dict_data"] = zstandard.ZstdCompressionDict(content)
                options["dict_data"].precompute_compress(level=LEVEL)
            self._compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, write_content_size=False, write_dict_id=False, **options))

    def __getstate__(self) -> dict:
        return {"dictionaries": self.dictionaries, "calibration": self.calibration}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    def features(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), 4))
        out[:, 3] = 1
        bad, good = self._compressors
        for row, text in zip(out, texts):
            blocks = _blocks(text)
            if len(blocks) > 1 and len(blocks[-1]) < BLOCK // 3:  # too short to tell on its own
                blocks[-2:] = [blocks[-2] + blocks[-1]]
            if blocks:
                sizes = np.array([(len(bad.compress(b)), len(good.compress(b)), len(b) + 16) for b in blocks], float)
                gain = sizes[:, 0] - sizes[:, 1]
                share = gain / (sizes[:, 0] + sizes[:, 1] + 200)          # a few words prove little
                row[:] = (gain.sum() / (sizes[:, :2].sum() + 200), share.min(), max(0, -share.min()) ** 0.5,
                          min(1.0, ((sizes[:, :2].min(1) + 40) / (sizes[:, 2] + 40)).min() * 3))
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        return likelihood(self.calibration, self.features(texts))
