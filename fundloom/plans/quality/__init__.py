"""Data quality: column profiles, the summary report, and audits of codes, transactions and prices."""
