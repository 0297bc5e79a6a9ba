"""Jobs that count school ceremonies and maintain the list of flower-buying events."""
