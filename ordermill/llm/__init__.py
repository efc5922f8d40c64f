"""Operations for preparing language-model training data: filtering, near-duplicate removal,
mixing, tokenizing, chat formatting and sharding. Nothing else in the library depends on them."""
