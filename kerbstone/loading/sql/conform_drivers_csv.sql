SELECT * EXCLUDE (precedence) FROM delivered_drivers
