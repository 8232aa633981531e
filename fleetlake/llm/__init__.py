"""Operations for preparing large language-model training corpora with Spark."""
