"""Operations for preparing training text: sharding, duplicates, mixing, extraction and scoring."""
