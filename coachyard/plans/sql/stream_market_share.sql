WITH named AS ${usable_arrivals} SELECT * FROM ${company_ranking}
