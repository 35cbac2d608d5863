"""Rule-based detection of suspicious activity and alert generation for investigators."""
