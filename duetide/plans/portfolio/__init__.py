"""The client portfolio: extract, clean and classify the daily snapshot."""
