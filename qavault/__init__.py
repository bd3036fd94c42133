"""Data Vault loading, integrity checks and analytics for Q&A community exports, on Spark."""
