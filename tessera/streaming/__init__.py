"""Structured Streaming jobs. Each micro-batch writes its own output
partition (``batch_id``), so a replayed batch replaces what it wrote before;
checkpoints live under the session's shared checkpoint folder."""
