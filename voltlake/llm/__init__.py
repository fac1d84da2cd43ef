"""Operations of a training-data pipeline: cleaning, deduplicating, mixing and
packing text corpora. Nothing outside this subpackage imports it."""
