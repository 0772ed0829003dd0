SELECT * RENAME (headword AS spelling) FROM word_attempts
