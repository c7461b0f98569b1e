"""Operators that turn a raw text corpus into training data for language models.

| Module | Purpose |
| --- | --- |
| `language` | Language identification using rank-order profiles |
| `simhash` | Near-duplicate text detection using a trie self-join of SimHash fingerprints |
| `embeddings` | Near-duplicate vector detection using tiled comparison in principal-component order |
| `lines` | Duplicate and near-duplicate line detection using a deletion-neighbourhood join |
| `decontamination` | Benchmark overlap detection using spaced seeds |
| `licenses` | License notice detection using diagonal voting |
| `urls` | Allowlist and blocklist filtering using a trie of hosts and paths |
| `chat` | Chat formatting from each participant's perspective, with loss masks |
| `mixing` | Source mixing to target weights using systematic sampling |
| `sharding` | Balanced sharding using sampled split points |
| `pii` | PII detection and redaction using a character LSTM with CRF transitions |
| `prefix_trie` | Shared conversation prefix detection using range minima over sorted LCPs |
| `manifest` | Merkle manifest with a proof for every row, stored as a postorder append log |

Production settings are in `queries`. Nothing else in the library depends on this package.
"""
