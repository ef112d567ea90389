"""Operations for preparing language-model training data: duplicates, licences, language,
toxicity, tokenisation, packing and sharding of a corpus of documents."""
