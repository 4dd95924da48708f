"""chainsift: index on-chain program activity with Spark.

Interface definitions (JSON files listing a program's instructions, events,
account layouts and types) are parsed into a catalogue DataFrame.  The
catalogue drives the decoding of landed raw transactions and account
observations into one typed table per instruction, event and account type,
claimed exactly once per signature, with append-only account history and a
derived latest state.  Read-side helpers filter, sort, page, count and
time-bucket the generated tables.

Every job is a DataFrame plan; Python only runs where bytes must be turned
into text (base58) and wide integers are rendered.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
