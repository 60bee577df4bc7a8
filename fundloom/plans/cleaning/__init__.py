"""Parse raw text into typed, validated rows: prices, transactions, performance metrics and the fund master."""
