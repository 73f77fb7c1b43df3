{{steps/checked_responses}}
