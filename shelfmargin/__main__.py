from shelfmargin.cli import main

main()
