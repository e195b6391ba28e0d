"""Motor-racing analytics: leaderboards, seasons, race pace and teammates."""
