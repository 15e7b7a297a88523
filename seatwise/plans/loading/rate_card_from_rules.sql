SELECT * FROM rate_cards
